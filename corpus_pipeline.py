"""Turn a folder of raw documents into a mixed, tokenized training corpus.

Each stage takes all documents that the stage before it kept, and its result is stored as a table
before the next one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lookback.llm import jobs
from lookback.llm.decontaminate import remove_copied_passages
from lookback.llm.language import keep_identified
from lookback.llm.mixing import mix_documents
from lookback.llm.near_duplicates import keep_one_of_each_group
from lookback.llm.token_files import read_token_files, write_token_files
from lookback.session import fresh_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no identifiable language."""
    return keep_identified(docs, jobs.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return remove_copied_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight calls for."""
    return mix_documents(docs, jobs.SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token files and list the documents in them."""
    path = fresh_dir(spark, "corpus-tokens")
    write_token_files(docs, path, jobs.word_tokenizer(), end_id=1, by_word=True)
    return read_token_files(spark, path)


STAGES: list[tuple[str, Stage]] = [
    ("keep_known_languages", keep_known_languages),
    ("drop_near_copies", drop_near_copies),
    ("remove_benchmark_passages", remove_benchmark_passages),
    ("mix_by_weight", mix_by_weight),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
