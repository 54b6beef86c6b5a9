"""Exact top-k by inner product with a three-phase uniform threshold.

Each vector is cut into slices, so a score is the sum of one partial score per slice, and every
task holds a list of partial scores for each slice.

1. Each task gathers the entries with the highest partial scores of each list. The k-th best total
   among all of these is a safe cutoff: the k-th best of all entries can't be lower.
2. The cutoff of each query is broadcast. An entry whose total reaches it must reach an equal share
   of it in some list, so each task collects the entries that do.
3. Their remaining scores are resolved exactly, and those below the cutoff go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lookback.session import materialize

#: Queries searched, and broadcast, at once.
QUERY_BLOCK = 4096
SLICES = 2
_ROWS = 2048


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """Integer vectors as rows of ``kind``; short vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest integer inner products: query_id, rank from 1, vec_id, score.

    ``vectors`` and ``queries`` hold vec_id and ``vector``, an array of integers. A query is never
    compared with rows of its own vec_id. Equal scores go to the smaller vec_id. Rows with a null
    vec_id or vector take no part; exact repeats of a row count once. With fewer than ``k``
    candidates, all are returned. Every score must fit a long; one that doesn't is an error.

    Doubles hold all scores below 2^53 exactly and multiply fastest. Where components are so large
    that scores may exceed that, products are made of 64-bit integers instead.
    """
    usable = "vec_id is not null and vector is not null and size(vector) > 0"
    vectors = materialize(vectors.select("vec_id", "vector").where(usable).distinct())
    queries = queries.select("vec_id", "vector").where(usable).distinct()
    bounds = vectors.agg(F.max(F.size("vector")), F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    width, largest = bounds[0] or 1, max(abs(int(b or 0)) for b in bounds[1:])
    kind = np.float64 if width * largest**2 < 1 << 53 else np.int64
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = None
    for block in range(max(blocks, 1)):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))) == block).toArrow().combine_chunks()
        own = _search(vectors, part, width, k, kind)
        if blocks > 1:  # one stored table per block keeps the plan small
            own = materialize(own)
        found = own if found is None else found.union(own)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _products(rows: np.ndarray, queries: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Inner products of every row and query. Sums of integers may pass 2^63 on the way, as they wrap
    back; if an end value does, other than those of ``own`` pairs, it is an error."""
    if rows.dtype == np.int64 and (np.abs(rows.astype(float) @ queries.T.astype(float))[~own] >= 2.0**63).any():
        raise ValueError("a score exceeds the range of a long")
    return rows @ queries.T


def _search(vectors: DataFrame, queries: pa.Table, width: int, k: int, kind: type) -> DataFrame:
    context = vectors.sparkSession.sparkContext
    ids = queries.column("vec_id").to_numpy()
    matrix = _matrix(queries.column("vector").combine_chunks(), width, kind) if len(ids) else np.zeros((0, width), kind)
    shared = context.broadcast((ids, matrix))
    exact = kind is np.int64
    no_score = np.iinfo(np.int64).min if exact else -np.inf
    # Partial scores of large integers might not fit a long where their sum does: these have one list.
    cuts = np.linspace(0, width, (1 if exact else SLICES) + 1).astype(int)
    slices = [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """(vec_ids, partial scores of each slice by row and query); a query's own rows get no score."""
        ids, matrix = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                own, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width, kind)
                same = own[:, None] == ids
                partial = [_products(rows[:, s], matrix[:, s], same) for s in slices]
                partial[0][same] = no_score
                yield own, partial

    def entries(query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(query.astype(np.int64)), pa.array(vec.astype(np.int64)), pa.array(score.astype(np.int64))], ["query", "vec_id", "score"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(ids):
            return
        best = None  # for each list and query: partial scores, totals, vec_ids
        for own, partial in lists(batches):
            total = sum(partial)
            now = [(p, total, np.broadcast_to(own[:, None], total.shape)) for p in partial]
            if best is not None:
                now = [tuple(np.concatenate(x) for x in zip(a, b)) for a, b in zip(best, now)]
            if len(now[0][0]) > k:
                top = [np.argpartition(p, len(p) - k, axis=0)[-k:] for p, _, _ in now]
                now = [tuple(np.take_along_axis(x, t, axis=0) for x in own) for own, t in zip(now, top)]
            best = now
        for _, total, vec in best or []:
            row, query = np.nonzero(total > no_score)
            yield entries(query, vec[row, query], total[row, query])

    columns = "query long, vec_id long, score long"
    gathered = vectors.mapInArrow(gather, columns).distinct()
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    kth = gathered.withColumn("place", F.row_number().over(order)).where(F.col("place") == k).select("query", "score").toPandas()
    cutoff = np.full(len(ids), no_score, kind)  # fewer than k gathered means fewer than k candidates
    cutoff[kth["query"].to_numpy(dtype=int)] = kth["score"].to_numpy(dtype=kind)
    safe = context.broadcast(cutoff)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, partial in lists(batches):
            share = safe.value if len(slices) == 1 else safe.value / len(slices)
            row, query = np.nonzero(np.logical_or.reduce([p >= share for p in partial]))
            total = sum(p[row, query] for p in partial)
            kept = (total >= safe.value[query]) & (total > no_score)
            yield entries(ids[query[kept]], own[row[kept]], total[kept])

    return vectors.mapInArrow(collect, columns).withColumnRenamed("query", "query_id")
