"""Mix sources to target shares by apportioning equal blocks of words.

Each source's documents are dealt to shards and put into a seeded order there, which makes one
long stream of words per shard. The mix consists of equal blocks of words. Sainte-Laguë
apportionment, which gives each next block to the highest quotient words / (2 * blocks + 1), deals
the blocks to sources by their targets, then each source's blocks to its shards by their words. A
shard takes its stream as often as its quota covers it, and the remaining blocks from a seeded
starting block on. So nearly all documents are taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lookback.llm.words import SPACED, Words, chunks
from lookback.session import materialize

BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
#: A source is repeated at most so often.
MOST_REPEATS = 3


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats of each party by highest quotients votes / (2 * seats + 1); ties go to the earlier party."""
    votes = np.asarray(votes, dtype=float)
    won = np.zeros(len(votes), dtype=np.int64)
    if seats <= 0 or not votes.sum() > 0:
        return won
    # At a price, a party wins every seat whose quotient is above it. Start just too dear.
    price = votes.sum() / seats / 2
    while True:
        won = np.maximum(np.ceil((votes / price - 1) / 2), 0).astype(np.int64)
        if won.sum() <= seats:
            break
        price *= max(won.sum() / seats, 1 + 1e-9)
    for _ in range(int(seats - won.sum())):
        won[np.argmax(votes / (2 * won + 1))] += 1
    return won


def capped_targets(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_REPEATS) -> np.ndarray:
    """Share all words by weight; no source gets above ``most`` times its size, the others share the rest."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (targets > most * sizes)
        if not above.any():
            break
        targets[above] = most * sizes[above]
        open_ &= ~above
    return targets


def shard_counts(sizes: pd.Series) -> pd.Series:
    """Shards of each source: one for every started million of words, and one at least."""
    return (-(-sizes // SHARD_WORDS)).clip(lower=1)


def with_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, the words of the whole text, and ``draw``, its seeded place."""
    out = docs.withColumn("size", F.lit(0).cast("long")).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            at = batch.schema.get_field_index("size")
            yield batch.set_column(at, batch.schema.field(at), pa.array(Words(batch.column("text"), SPACED).counts(), pa.int64()))

    return out.mapInArrow(count, out.schema)


def plan_mix(sized: DataFrame, weights: tuple[float, ...], seed: int = 0) -> DataFrame:
    """``sized`` (see with_sizes) with source_size, target, taken, and the words to take.

    ``weights`` repeat over the sources in code-point order, a null source last. ``repeats`` whole
    copies of a document are taken, and once more its words [from_1, to_1) and [from_2, to_2).
    ``taken`` counts all of these. Empty documents are never taken. Equal rows are separate
    documents. The plan depends on the rows and the seed only.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()  # a row per source
    totals = totals.sort_values("source", na_position="last", key=lambda s: s.map(lambda x: x.encode(), na_action="ignore")).reset_index(drop=True)
    totals["target"] = capped_targets(totals.source_size, np.resize(np.array(weights, float), len(totals)))
    # A corpus of few words is mixed in smaller blocks, down to single words.
    block_words = int(np.clip(totals.source_size.sum() // 1000, 1, BLOCK_WORDS))
    totals["blocks"] = sainte_lague(totals.target.to_numpy(), round(totals.source_size.sum() / block_words))
    totals["shards"] = shard_counts(totals.source_size)
    plan = sized.sparkSession.createDataFrame(
        [(None if pd.isna(r.source) else r.source, int(r.source_size), float(r.target), int(r.blocks), int(r.shards)) for r in totals.itertuples()],
        "source string, source_size long, target double, blocks long, shards long",
    )
    same_source = F.col("s.source").eqNullSafe(F.col("p.source"))
    placed = sized.alias("s").join(plan.alias("p"), same_source).select("s.*", "source_size", "target", "blocks", "shards")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("draw"), F.col("shards")))

    def apportion(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        quota = sainte_lague(shards.words.to_numpy(), int(shards.blocks.iloc[0])) * block_words
        return shards.assign(quota=np.minimum(quota, MOST_REPEATS * shards.words))[["source", "shard", "words", "quota"]]

    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
    shards = materialize(shards.groupBy("source").applyInPandas(apportion, "source string, shard long, words long, quota long"))

    stream = Window.partitionBy("source", "shard").orderBy("draw", "doc_id")
    placed = placed.withColumn("start", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    same_shard = same_source & (F.col("s.shard") == F.col("p.shard"))
    out = placed.alias("s").join(shards.alias("p"), same_shard).select("s.*", "words", "quota")
    many = F.greatest("words", F.lit(1))
    out = (
        out.withColumn("repeats", F.when(F.col("size") > 0, F.expr("quota div greatest(words, 1)")).otherwise(0))
        .withColumn("arc", F.pmod("quota", many))
        .withColumn("from", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(many / block_words)) * block_words)
    )
    # The remaining blocks are one stretch of the stream that may run over its end to its start.
    for k, shift in (("1", F.lit(0)), ("2", F.col("words"))):
        begin = F.least(F.greatest(F.col("from") - shift - F.col("start"), F.lit(0)), "size")
        end = F.least(F.greatest(F.col("from") + F.col("arc") - shift - F.col("start"), F.lit(0)), "size")
        out = out.withColumn(f"from_{k}", begin).withColumn(f"to_{k}", end)
    taken = F.expr("repeats * size + to_1 - from_1 + to_2 - from_2").cast("long")
    return out.withColumn("taken", taken).drop("blocks", "shards", "shard", "start", "words", "quota", "arc", "from", "draw")


def mix_documents(docs: DataFrame, weights: tuple[float, ...], seed: int = 0) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a row for every copy and excerpt taken.

    Excerpts, at most a few per shard, are cut at words; ``n_chars`` follows the text if present.
    Other columns are carried along, whatever their names.
    """
    names, schema = docs.columns, docs.schema
    # The plan adds columns of its own, so the documents' other columns travel under free names.
    carried = [c if c in ("doc_id", "text", "source", "n_chars") else f"carried_{i}" for i, c in enumerate(names)]
    planned = plan_mix(with_sizes(docs.toDF(*carried), seed), weights, seed)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            plan = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("size", "repeats", "from_1", "to_1", "from_2", "to_2")}
            whole = plan["repeats"] + sum((plan[f"to_{k}"] - plan[f"from_{k}"] == plan["size"]) & (plan["size"] > 0) for k in "12")
            kept = batch.select(carried).rename_columns(names)
            yield kept.take(pa.array(np.repeat(np.arange(len(whole)), whole)))
            for k in "12":
                length = plan[f"to_{k}"] - plan[f"from_{k}"]
                for i in np.flatnonzero((length > 0) & (length < plan["size"])):
                    row = kept.slice(i, 1)
                    words = Words(row.column("text"), SPACED)
                    text = words.data[words.starts[plan[f"from_{k}"][i]] : words.ends[plan[f"to_{k}"][i] - 1]].tobytes().decode()
                    values = {c: row.column(c) for c in names} | {"text": pa.array([text], row.schema.field("text").type)}
                    if "n_chars" in names:
                        values["n_chars"] = pa.array([len(text)]).cast(row.schema.field("n_chars").type)
                    yield pa.RecordBatch.from_arrays(list(values.values()), names=names)

    return planned.mapInArrow(take, schema)
