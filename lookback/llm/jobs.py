"""Ready-made runs of the text operators over a folder of Parquet tables.

Each job takes ``(spark, folder)`` and works on the whole tables ``documents``, ``benchmark``,
``pages`` or ``embeddings`` there.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.decontaminate import contamination_report
from lookback.llm.language import LanguageModel, fit_language_model, identify_language
from lookback.llm.licenses import scan_licenses
from lookback.llm.line_dedup import delete_repeated_lines
from lookback.llm.main_text import extract_main_text
from lookback.llm.mixing import plan_mix, with_sizes
from lookback.llm.near_duplicates import near_duplicate_groups
from lookback.llm.surrogates import replace_personal_data
from lookback.llm.token_files import read_token_files, write_token_files
from lookback.llm.top_scores import top_scores
from lookback.llm.word_scores import score_texts
from lookback.session import fresh_dir

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Key of the stand-ins for personal data, unless the environment names one.
DEMO_KEY = "not-a-secret"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names, as JSON."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and from which."""
    return contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then report what the files hold of each."""
    path = fresh_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, word_tokenizer(), end_id=1, by_word=True)
    return read_token_files(spark, path)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_language_model(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.where(~held_out()).select("text", "lang", "doc_id"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    found = identify_language(docs.select("doc_id", "text"), train_language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def replace_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with stand-ins for personal data; STAND_IN_KEY holds the secret key."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, os.environ.get("STAND_IN_KEY", DEMO_KEY))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return plan_mix(with_sizes(docs).drop("text"), SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all, by the inner product of 1/64 steps."""
    x = _table(spark, folder, "embeddings").where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = x.select(F.col("vec_id").cast("long"), F.expr("transform(embedding, x -> floor(64 * double(x)))").alias("vector"))
    return top_scores(vectors, vectors.where("vec_id % 20 = 0"), 20)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that documents contain."""
    return scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))


def delete_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return delete_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under an n-gram model of nine tenths of them."""
    docs = _table(spark, folder, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs.select("doc_id", "text", unseen.alias("held_out")))
