"""Exact similarity join of documents on their word shingles, reduced to groups of near copies.

A document's set holds its distinct runs of five words. Two documents link when their sets'
Jaccard similarity reaches the threshold; the join finds every link between different texts that
can change a group, without comparing all pairs:

1. One fixed order of all shingles, rare ones first. Linked sets must share one of their first
   few shingles, so an inverted index over those is enough. Rarity comes from a table of counts
   whose size is fixed; any table gives right results, a good one keeps index lists short.
2. Index lists are sorted by set size. Each set is first compared with a few sets that it
   meets most often, in several turns. Sets found similar form classes, and a set takes over the class of its similar set
   as its answer.
3. Only sets of different classes are still open. Lists are cut into blocks of similar set sizes,
   blocks out of reach are skipped, and so are entries whose position in the set leaves too few
   shingles to reach the threshold.

Texts are named by a 64-bit hash, so exact copies are one set from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lookback.llm.components import connected_components
from lookback.llm.words import SPACED, Words, chunks, shingles
from lookback.session import discard, materialize, row_count

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Slots of the shared count table: 4 MB, whatever the input.
COUNT_BITS = 20
#: Parts of the count table that are summed up apart from each other.
COUNT_PARTS = 64
#: How many neighbours a set looks at in each of its lists, turn by turn. Few sets are still on their
#: own in the second turn. All other pairs follow where they can still matter.
REACH = (1, 16)
#: Text hashes that are broadcast at most, at 8 bytes each.
BROADCAST_KEYS = 4_000_000
_REST = np.uint64(64 - COUNT_BITS)


def _text_shingles(batch: pa.RecordBatch, size: int, seen: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(row, shingle hashes with repeats) of each row whose text hash this task has not seen."""
    words = Words(batch.column("text"), SPACED)
    values, starts = shingles(words.hashes(), words.first, size)
    for i, key in enumerate(batch.column("key").to_pylist()):
        if key not in seen:
            seen.add(key)
            yield i, values[starts[i] : starts[i + 1]]


def _set_sizes(texts: DataFrame, size: int) -> DataFrame:
    """(key, n, counts): set sizes of the texts each task meets, and one row of shingle counts per task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(1 << COUNT_BITS, dtype=np.uint32), set()
        for batch in chunks(batches):
            keys, sizes, slots = [], [], [np.zeros(0, np.uint64)]
            names = batch.column("key").to_pylist()
            for i, values in _text_shingles(batch, size, seen):
                own = np.unique(values)
                slots.append(own >> _REST)
                keys.append(names[i])
                sizes.append(len(own))
            counts += np.bincount(np.concatenate(slots).astype(np.int64), minlength=len(counts)).astype(np.uint32)
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.nulls(len(keys), pa.binary())], ["key", "n", "counts"])
        yield pa.record_batch([pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([counts.tobytes()], pa.binary())], ["key", "n", "counts"])

    return texts.mapInArrow(scan, "key long, n long, counts binary")


def _rarity(sizes: DataFrame) -> np.ndarray:
    """Slots of the count table ranked from rare to common; its size does not depend on the input."""
    tables = sizes.where("counts is not null").select("counts").rdd
    parts = tables.flatMap(lambda row: enumerate(np.frombuffer(row[0], np.uint32).astype(np.uint64).reshape(COUNT_PARTS, -1)))
    total = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), dtype=np.uint64)
    for part, counts in parts.reduceByKey(np.add, COUNT_PARTS).collect():
        total[part] = counts
    rank = np.empty(1 << COUNT_BITS, dtype=np.uint32)
    rank[np.argsort(total.ravel(), kind="stable")] = np.arange(1 << COUNT_BITS, dtype=np.uint32)
    return rank


def _ordered(values: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The distinct shingles, renamed one to one so that ascending order starts with rare ones."""
    return np.unique((rank[values >> _REST].astype(np.uint64) << _REST) | (values & np.uint64((1 << (64 - COUNT_BITS)) - 1)))


def _index(texts: DataFrame, rank, size: int, percent: int) -> DataFrame:
    """(token, key, n, pos): the first shingles of every set, enough to share one with any linked set."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in chunks(batches):
            tokens, keys, sizes, positions = [], [], [], []
            names = batch.column("key").to_pylist()
            for i, values in _text_shingles(batch, size, seen):
                own = _ordered(values, rank.value)
                prefix = len(own) - (percent * len(own) + 99) // 100 + 1 if len(own) else 0
                tokens.append(own[:prefix])
                keys.append(np.full(prefix, names[i]))
                sizes.append(np.full(prefix, len(own), np.int32))
                positions.append(np.arange(prefix, dtype=np.int32))
            if tokens:
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate(tokens).view(np.int64)),
                        pa.array(np.concatenate(keys).astype(np.int64)),
                        pa.array(np.concatenate(sizes).astype(np.int32)),
                        pa.array(np.concatenate(positions).astype(np.int32)),
                    ],
                    ["token", "key", "n", "pos"],
                )

    return texts.mapInArrow(scan, "token long, key long, n int, pos int")


def _reachable(a: str, b: str, percent: int) -> str:
    """Whether two index entries can be the first shared shingle of linked sets; ``b`` has the larger set."""
    rest = f"least({a}.n - {a}.pos, {b}.n - {b}.pos)"
    return (
        f"100 * {a}.n >= {percent} * {b}.n and "
        f"100 * cast({rest} as long) >= {percent} * (cast({a}.n as long) + {b}.n - {rest})"
    )


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of text hashes whose sets reach the similarity, compared in full."""
    wanted = materialize(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    few = row_count(wanted) <= BROADCAST_KEYS  # beyond that, the texts are shuffled to their keys
    found = texts.join(F.broadcast(wanted) if few else wanted, "key", "leftsemi").dropDuplicates(["key"])
    found = materialize(found)
    both = pairs.join(found.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a").join(
        found.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(iter([whole]), "text_a"):
                sides = []
                for name in ("text_a", "text_b"):
                    words = Words(batch.column(name), SPACED)
                    sides.append(shingles(words.hashes(), words.first, size))
                keep = []
                for i in range(batch.num_rows):
                    a, b = (np.unique(values[starts[i] : starts[i + 1]]) for values, starts in sides)
                    merged = np.sort(np.concatenate([a, b]), kind="stable")
                    shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
                    keep.append(shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    linked = materialize(both.mapInArrow(compare, "a long, b long"))
    discard(wanted, found)
    return linked


def _merged(classes: DataFrame | None, links: DataFrame) -> DataFrame:
    """The classes (node, label) after new links; a class counts as links of its members to its label."""
    if classes is None:
        return materialize(connected_components(links))
    if not row_count(links):
        return classes
    return materialize(connected_components(links.union(classes.select(F.col("node").alias("a"), F.col("label").alias("b")))))


def _with_labels(index: DataFrame, classes: DataFrame | None) -> DataFrame:
    """Index entries with ``label``, the class of their set; a set without links is its own class."""
    if classes is None:
        return index.withColumn("label", F.col("key"))
    known = index.join(classes.withColumnRenamed("node", "key"), "key", "left")
    return known.withColumn("label", F.coalesce("label", "key"))


def _partners(entries: DataFrame, turn: int, percent: int) -> DataFrame:
    """(a, b): for each set, sets of other classes that stand beside it in its lists.

    Each list is put into an order of its own, so a set has other neighbours in every list. Those it
    meets most often are the likeliest to be similar.
    """
    shuffled = Window.partitionBy("token").orderBy(F.xxhash64("token", "key", F.lit(turn)))
    pairs = entries.select("token", "key", F.struct("n", "key", "pos", "label").alias("x"))
    reach = REACH[turn]
    pairs = pairs.withColumn("beside", F.collect_list("x").over(shuffled.rowsBetween(-reach, -1)))
    pairs = pairs.select("x", F.explode(F.expr("filter(beside, y -> y.label <> x.label)")).alias("y"))
    pairs = pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).where(_reachable("x", "y", percent))
    pairs = pairs.groupBy(F.col("x.key").alias("a"), F.col("y.key").alias("b")).agg(F.count("*").alias("lists"))
    likeliest = Window.partitionBy("b").orderBy(F.desc("lists"), "a")
    return pairs.withColumn("place", F.row_number().over(likeliest)).where(F.col("place") <= 16 * reach).select("a", "b")


def _members(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, key, n_shingles, label) of every document; ``label`` names its group of linked texts."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    filled = texts.where("text is not null").select("key", "text")
    sizes = materialize(_set_sizes(filled, size))
    rank = docs.sparkSession.sparkContext.broadcast(_rarity(sizes))

    # Index entries of shingles that several texts share.
    in_list = Window.partitionBy("token").orderBy("n", "key")
    index = (
        _index(filled, rank, size, percent)
        .withColumn("before", F.lag("key").over(in_list))
        .withColumn("after", F.lead("key").over(in_list))
        .where("(before is not null or after is not null) and not (before <=> key)")
    )
    index = materialize(index.drop("before", "after"))
    rank.destroy()

    classes = tried = None
    for turn in range(len(REACH)):
        entries = _with_labels(index, classes)
        pairs = _partners(entries, turn, percent)
        pairs = materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        found = _links(pairs, filled, size, percent)
        tried = pairs if tried is None else tried.union(pairs)
        classes = _merged(classes, found)

    # What is still open: sets of different classes in the same list, in blocks of similar size.
    entries = _with_labels(index, classes).withColumn("block", F.floor(F.log("n") / math.log(100 / percent)).cast("int"))
    entries = materialize(entries)
    mixed = entries.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    entries = entries.join(mixed.select("token"), "token", "leftsemi")
    smaller = entries.withColumn("block", F.explode(F.array("block", F.col("block") + 1))).alias("x")
    open_pairs = (
        smaller.join(entries.alias("y"), ["token", "block"])
        .where("x.label <> y.label and (x.n < y.n or x.n = y.n and x.key < y.key)")
        .where(_reachable("x", "y", percent))
        .select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
        .distinct()
    )
    open_pairs = materialize(open_pairs.join(tried, ["a", "b"], "left_anti"))
    classes = _merged(classes, _links(open_pairs, filled, size, percent))

    members = (
        texts.drop("text")
        .join(sizes.where("key is not null").groupBy("key").agg(F.max("n").alias("n_shingles")), "key", "left")
        .join(classes.withColumnRenamed("node", "key"), "key", "left")
        .select("doc_id", "key", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("label", "key").alias("label"))
    )
    return materialize(members)


def near_duplicate_groups(
    docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    A text with fewer than ``size`` words has one shingle, all its words. Null texts and texts
    without words have none and link with nothing, so they are their own component. Repeated rows
    stay; rows that share a doc_id but not the text are separate documents. A null doc_id is never
    the smallest; where all of a group are null, component_id is null.
    """
    members = _members(docs, size, percent)
    smallest = members.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (
        members.where("n_shingles > 0")
        .join(smallest, "label")
        .select("doc_id", "n_shingles", "component_id")
        .union(members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def keep_one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies: that of the smallest doc_id.

    A null doc_id counts as the smallest; between equal ones the text decides. Of repeated rows one
    stays. Documents without words are never copies and all stay. Columns stay as they are.
    """
    members = _members(docs, size, percent)
    first = members.where("n_shingles > 0").groupBy("label").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    # Rows that share doc_id and text need one more step, which sees only them.
    repeated = members.where("n_shingles > 0").groupBy("doc_id", "key").count().where("count > 1")
    first = first.select("first.*").join(repeated.withColumnRenamed("key", "same").withColumnRenamed("doc_id", "same_id"), F.expr("key = same and doc_id <=> same_id"), "left")
    first = materialize(first.select(F.col("doc_id").alias("__id"), F.col("key").alias("__key"), F.col("same").isNotNull().alias("__repeated")))
    wordless = members.where("n_shingles = 0").select("key").distinct().select(F.lit(None).cast("long").alias("__id"), F.col("key").alias("__key"))
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    same = (F.col("__text") == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    single = keyed.join(first.where("not __repeated"), same, "leftsemi")
    several = keyed.join(first.where("__repeated"), same, "leftsemi").dropDuplicates(["doc_id", "__text"])
    empty = keyed.join(wordless, F.col("__text") == F.col("__key"), "leftsemi")
    return single.union(several).union(empty).select(docs.columns)
