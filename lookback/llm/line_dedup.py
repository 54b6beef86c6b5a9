"""Delete passages that a document shares with an earlier one, found by aligning their lines.

A passage is a run of consecutive lines with enough words. Documents are paired through the shortest
such runs: each run pairs a document with the first document that has it, so a passage in a million
documents makes a million pairs and no more, and common passages need no cut-off. Each pair is
aligned by patience diff: lines that are unique in both documents anchor the alignment, and blocks
grow from the anchors over equal neighbours. Passages that stand in another order or more than once
are outside any alignment; they are found by their runs. Both are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.session import materialize

#: Words a shared passage needs at least to be deleted.
BLOCK_WORDS = 10
SPACES = " \t\x0b\x0c\r"
#: Odd, so that it has an inverse among 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15


def align(earlier: list, later: list) -> list[tuple[int, int, int]]:
    """Common blocks (start in earlier, start in later, length), in order in both (patience diff)."""
    once = [{x for x, n in Counter(lines).items() if n == 1} for lines in (earlier, later)]
    place = {x: i for i, x in enumerate(earlier) if x in once[0] and x in once[1]}
    anchors = [(place[x], j) for j, x in enumerate(later) if x in place]
    # Longest run of anchors that ascends in both documents, by patience sorting.
    tops: list[int] = []
    piles: list[int] = []
    back = [-1] * len(anchors)
    for k, (i, _) in enumerate(anchors):
        pile = bisect_left(tops, i)
        back[k] = piles[pile - 1] if pile else -1
        tops[pile : pile + 1] = [i]
        piles[pile : pile + 1] = [k]
    chain, k = [], piles[-1] if piles else -1
    while k >= 0:
        chain.append(anchors[k])
        k = back[k]
    blocks: list[tuple[int, int, int]] = []
    low_i = low_j = 0
    for i, j in reversed(chain):
        if i < low_i or j < low_j:  # already inside the last block
            continue
        a, b = i, j
        while a > low_i and b > low_j and earlier[a - 1] == later[b - 1]:
            a, b = a - 1, b - 1
        low_i, low_j = i + 1, j + 1
        while low_i < len(earlier) and low_j < len(later) and earlier[low_i] == later[low_j]:
            low_i, low_j = low_i + 1, low_j + 1
        blocks.append((a, b, low_i - a))
    return blocks


def shortest_runs(lines: np.ndarray, words: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of the shortest runs of ``least`` words from each line on and up to each line.

    ``ends`` are the places where the documents end that ``lines`` and ``words`` hold one after
    another. Every longer run is covered by those of these runs that lie in it.
    """
    n, document = len(lines), np.searchsorted(ends, np.arange(len(lines)), "right")
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    first, last = np.concatenate([[0], ends])[document], ends[document]
    onward = np.searchsorted(total, total[:-1] + least, "left")
    back = np.searchsorted(total, total[1:] - least, "right") - 1
    starts, stops = np.flatnonzero(onward <= last), np.flatnonzero(back >= first)
    stops = stops[onward[back[stops]] != stops + 1]  # the others are the same runs
    start, end = np.concatenate([starts, back[stops]]), np.concatenate([onward[starts], stops + 1])
    # Differences of one running sum of line hashes, each times a power of the base.
    power, inverse = (np.cumprod(np.array([1] + [x] * n, np.uint64)) for x in (_BASE, pow(_BASE, -1, 2**64)))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.astype(np.uint64) * power[:-1], dtype=np.uint64)])
    return start, end, ((running[end] - running[start]) * inverse[start]).astype(np.int64)


def shared_lines(earlier: list[int], later: list[int], words: list[int], least: int = BLOCK_WORDS) -> list[int]:
    """The places in ``later`` of all lines in passages of ``least`` words that ``earlier`` has too."""
    shared = np.zeros(len(later) + 1, np.int64)
    for _, start, length in align(earlier, later):
        if sum(words[start : start + length]) >= least:
            shared[start : start + length] = 1
    if not shared[:-1].all():
        count = dict(zip(later, words))
        # A line that only the earlier document has is in no common run, so its words do not matter.
        known = shortest_runs(np.array(earlier, np.int64), np.array([count.get(x, least) for x in earlier], np.int64), np.array([len(earlier)]), least)[2]
        start, end, runs = shortest_runs(np.array(later, np.int64), np.array(words, np.int64), np.array([len(later)]), least)
        moved, steps = np.isin(runs, known), np.zeros(len(later) + 1, np.int64)
        np.add.at(steps, start[moved], 1)
        np.add.at(steps, end[moved], -1)
        shared += np.cumsum(steps)
    return np.flatnonzero(shared[:-1]).tolist()


def _line_table(docs: DataFrame) -> DataFrame:
    """(row, doc_id, lines, words): hashes and word counts of every line, white space at its ends aside.

    A word is a run of anything but white space, so any number of spaces or tabs separates two words.
    """
    split = F.split("text", "\n")
    # Most texts have single spaces only, where trimming and counting are much cheaper.
    odd = F.col("text").contains("  ")
    for space in SPACES[1:]:
        odd = odd | F.col("text").contains(space)
    lines = F.when(odd, F.transform(split, lambda x: F.btrim(x, F.lit(SPACES)))).otherwise(F.transform(split, lambda x: F.trim(x)))
    spread = F.transform(lines, lambda x: F.size(F.array_remove(F.split(F.translate(x, SPACES, " " * len(SPACES)), " "), "")))
    single = F.transform(lines, lambda x: F.when(x != "", F.length(x) - F.length(F.translate(x, " ", "")) + 1).otherwise(0))
    return docs.select("row", "doc_id", F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"), F.when(odd, spread).otherwise(single).alias("words"))


def repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(row, drop): for each document that loses lines, the numbers (from 0) of those lines.

    ``docs`` needs doc_id, text and ``row``, a unique key. The earlier document is the one with the
    smaller (doc_id, row); a null doc_id comes first. Null and empty texts never match, and
    empty lines only within or beside a shared passage.
    """
    table = materialize(_line_table(docs.where("text is not null")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, words = batch.column("lines"), batch.column("words").flatten().to_numpy()
            ends = np.cumsum(lines.value_lengths().to_numpy(), dtype=np.int64)
            start, _, runs = shortest_runs(lines.flatten().to_numpy(), words, ends, block_words)
            document = pa.array(np.searchsorted(ends, start, "right"))
            yield pa.record_batch([batch.column("row").take(document), batch.column("doc_id").take(document), pa.array(runs)], ["row", "doc_id", "run"])

    spots = table.mapInArrow(cut, "row long, doc_id long, run long").select(F.struct("doc_id", "row").alias("doc"), "run")
    first = spots.groupBy("run").agg(F.min("doc").alias("first"))
    pairs = (
        spots.join(first, "run")
        .where("first < doc")
        .select(F.col("doc.row").alias("row"), F.col("first.row").alias("other"))
        .distinct()
    )
    both = pairs.join(table.select("row", "lines", "words"), "row").join(
        table.select(F.col("row").alias("other"), F.col("lines").alias("other_lines")), "other"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, drops = [], []
            for row in batch.to_pylist():
                drop = shared_lines(row["other_lines"], row["lines"], row["words"], block_words)
                if drop:
                    rows.append(row["row"])
                    drops.append(drop)
            yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(drops, pa.list_(pa.int32()))], ["row", "drop"])

    found = both.select("row", "lines", "words", "other_lines").mapInArrow(compare, "row long, drop array<int>")
    return found.groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("drop")))).alias("drop"))


def delete_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, text without the passages of earlier documents, n_lines and n_deleted.

    Repeated rows are separate documents, of which all but one lose the shared lines. Null texts
    stay null, with no lines. Texts that lose nothing stay exactly as they are.
    """
    keyed = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"))
    drops = repeated_lines(keyed, block_words)
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(F.col("lines"), lambda _, i: ~F.array_contains("drop", i)), "\n")
    return (
        keyed.join(drops, "row", "left")
        .withColumn("lines", lines)
        .select(
            "doc_id",
            F.when(F.col("drop").isNull(), F.col("text")).otherwise(kept).alias("text"),
            F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
            F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long").alias("n_deleted"),
        )
    )
