"""Find stretches of words that repeat with a period, and collapse them to one round.

A run is a stretch in which words one period apart are equal, that is at least two periods and
``LEAST_WORDS`` long, and that cannot be made longer at either end. So every word of a run stands
in it at least twice. A word that occurs once in a segment of a text therefore belongs to no run
there, and cuts the segment in two, in which further words may occur once. Cutting goes on until no
segment changes, for all texts of a batch at once. Ordinary prose is gone by then. The segments
that are left are compared with themselves at every lag.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.words import SPACED, Words, chunks

#: Words that a run has at least.
LEAST_WORDS = 12
#: At large lags, this many evenly spaced words of a period are compared first.
PROBES = 16

# Words are runs of anything but white space, and capitals differ from small letters.
_EXACT = SPACED.copy()
_EXACT[65:91] = np.arange(65, 91)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def repeating_segments(words: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """(start, end) of the segments that may hold runs; ``text`` numbers the text of every word."""
    place, words = np.arange(len(words)), np.unique(words, return_inverse=True)[1]
    segment, starts, changed = text, np.zeros(0, np.int64), True
    while changed and len(place):
        _, kind, count = np.unique(segment * (words.max() + 1) + words[place], return_inverse=True, return_counts=True)
        kept = count[kind] > 1
        place, segment = place[kept], segment[kept]
        # A segment ends where a word was cut out and where the next one starts.
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(segment) != 0)])[: len(place)])
        sizes = np.diff(np.append(starts, len(place)))
        long = np.repeat(sizes >= least, sizes)
        place, segment = place[long], np.repeat(np.arange(len(starts)), sizes)[long]
        changed = not (kept.all() and long.all())
    return [(a, b + 1) for a, b in zip(place[starts].tolist(), place[np.append(starts[1:], len(place)) - 1].tolist())] if len(place) else []


def _stretches(equal: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(start, end) of all stretches of at least ``least`` true values."""
    if np.count_nonzero(equal) < least:
        return []
    edges = np.flatnonzero(np.diff(equal.view(np.int8), prepend=0, append=0))
    starts, ends = edges[0::2], edges[1::2]
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def scan_lags(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment, by start, then period.

    Lags are tried in ascending order. A run also repeats at multiples of its period, with the same
    start and end, so a stretch inside a known run whose period divides the lag is not new. At a
    large lag, only every so-manieth word is compared first, which keeps the whole scan near
    ``PROBES`` comparisons per word and halving of the lag.
    """
    size, runs = len(words), []
    for lag in range(1, size // 2 + 1):
        if size < least:
            break
        matches = max(least - lag, lag)  # words that must equal the one a lag later
        step = max(1, lag // PROBES)
        equal = words[: size - lag : step] == words[lag::step]
        for first, last in _stretches(equal, matches // step):
            first, last = first * step, (last - 1) * step
            if any(lag % p == 0 and a <= first and last + lag < a + n for a, n, p in runs):
                continue
            low, high = max(first - step + 1, 0), min(last + step, size - lag)
            for a, b in _stretches(words[low:high] == words[low + lag : high + lag], matches):
                run = (low + a, b - a + lag, lag)
                if not any(lag % p == 0 and (s, n) == run[:2] for s, n, p in runs):
                    runs.append(run)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def word_runs(texts: pa.Array, least: int = LEAST_WORDS) -> tuple[Words, list[list[tuple[int, int, int]]]]:
    """The words of all texts, and the runs of each text with words numbered from 0."""
    found = Words(texts, _EXACT)
    hashes = found.hashes()
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    text = np.repeat(np.arange(len(texts)), found.counts())
    for start, end in repeating_segments(hashes, text, least):
        own = text[start]
        runs[own] += [(int(start - found.first[own]) + a, n, p) for a, n, p in scan_lags(hashes[start:end], least)]
    return found, runs


def _collapse(found: Words, text: int, runs: list[tuple[int, int, int]]) -> str:
    """The text's words without those that follow the first period of a run, one space apart."""
    first, last = found.first[text], found.first[text + 1]
    kept = np.ones(last - first, dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    spans = zip(found.starts[first:last][kept].tolist(), found.ends[first:last][kept].tolist())
    data = found.data[: found.offsets[text + 1]].data
    return b" ".join([bytes(data[a:b]) for a, b in spans]).decode()


def _collapsed(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """doc_id, runs and collapsed text of every row, a few megabytes of text at a time."""
    for batch in chunks(batches):
        found, runs = word_runs(batch.column("text"), least)
        offsets = np.concatenate([[0], np.cumsum([len(own) for own in runs])])
        parts = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
        fields = pa.StructArray.from_arrays([pa.array(parts[:, k]) for k in range(3)], ["start", "length", "period"])
        texts = pa.array([_collapse(found, i, own) for i, own in enumerate(runs)], pa.string())
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields)
        yield pa.record_batch([batch.column("doc_id"), lists, texts], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``runs``, and the text with every run collapsed.

    ``runs`` lists start (a word number from 0), length and period in words, by start, then period.
    The collapsed text has one space between words, also where nothing repeats. Null and empty
    texts have no runs and an empty text. Repeated rows are separate documents; columns other than
    doc_id and text are left out.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), "text")
    return chosen.mapInArrow(lambda batches: _collapsed(batches, least), f"doc_id long, runs {RUNS}, text string")


def run_report(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per document: its number of runs, its longest run, and checksums of all runs and of the collapsed text.

    The longest run is the first of those with the greatest length, then the one with the smallest
    period; ``exponent_milli`` is a thousand times its length in periods, rounded down. Without a
    run these four columns are null.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The texts are checked here, since sending them on would cost more than finding the runs.
        for batch in _collapsed(batches, least):
            sums = [hashlib.sha256(text.as_py().encode()).hexdigest() for text in batch.column("text")]
            yield batch.set_column(2, "collapsed_sha256", pa.array(sums, pa.string()))

    longest = "array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    chosen = docs.select(F.col("doc_id").cast("long"), "text")
    found = chosen.mapInArrow(check, f"doc_id long, runs {RUNS}, collapsed_sha256 string").withColumn("longest", F.expr(longest))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"),
        "collapsed_sha256",
    )
