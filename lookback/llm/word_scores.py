"""Log-probabilities of texts under a smoothed n-gram model of the whole corpus.

The model is a backoff automaton. Its states are the word sequences that training texts hold as
contexts. A state has an arc for every word seen after it, and a failure arc, with the weight of
backing off, to the state without its oldest word. A text is scored in one pass from left to right.

The automaton of a large corpus fits no machine, but a block of texts only ever asks for the
sequences that it holds. So every block counts its own, the counts of all blocks are summed in
buckets of hashes, each bucket returns the sums that each block asked for, and every block builds
and runs just its part of the automaton. Nothing is pruned, and no part grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.words import SPACED, Words, chunks, mix
from lookback.session import materialize

#: Words of a sequence, with the one that it predicts. Each further order adds shuffled data.
ORDER = 2
#: A block is closed at so many words; a longer text makes a longer block.
BLOCK_WORDS = 600_000
#: Sequences that a bucket of counts holds at most, on average.
BUCKET_SEQUENCES = 4_000_000
#: Added to the count of every single word, and of one unknown word.
UNSEEN = 0.1
#: A context weighs its own counts against this many words drawn by the shorter context.
PRIOR = 200.0

#: The end of a text. It is also what comes before the first word.
END = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def pack(numbers: np.ndarray) -> bytes:
    """Non-negative integers as planes of bytes, which compress well where most are small."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<i8").reshape(-1)


@dataclass
class Sequences:
    """The distinct sequences of one length in a block."""

    at: np.ndarray  # for each place of the text stream, the sequence that ends there, or -1
    place: np.ndarray  # a place where each sequence ends
    hashes: np.ndarray  # its name in all blocks


def find_sequences(stream: np.ndarray, vocabulary: np.ndarray, order: int) -> list[Sequences]:
    """The sequences of 1 to ``order`` words in a stream of word numbers, with ``END`` around each text."""
    place = np.full(len(vocabulary), -1)
    place[stream] = np.arange(len(stream))
    found = [Sequences(stream, place, mix(vocabulary + _STEP))]
    for size in range(2, order + 1):
        before = np.concatenate([[-1], found[-1].at[:-1]])
        if size > 2:  # no sequence spans two texts
            before[1:][stream[:-1] == END] = -1
        ends = np.flatnonzero(before >= 0)
        names, kind = np.unique(before[ends] * len(vocabulary) + stream[ends], return_inverse=True)
        at = np.full(len(stream), -1)
        at[ends] = kind
        place = np.empty(len(names), np.int64)
        place[kind] = ends
        hashes = mix(found[-1].hashes[before[place]] * _STEP + vocabulary[stream[place]] + np.uint64(size))
        found.append(Sequences(at, place, hashes))
    return found


class BackoffAutomaton:
    """The part of the model that a block of texts needs, from the counts of its sequences."""

    def __init__(self, found: list[Sequences], counts: list[np.ndarray], trained: int, known: int, prior: float = PRIOR):
        """``trained`` words were counted in the corpus, ``known`` of them distinct."""
        self.kinds = len(counts[0])
        chance = (counts[0] + UNSEEN) / (trained + UNSEEN * (known + 1))
        # State 0 knows no context; then come the sequences of each length below the order.
        offsets = np.cumsum([1, *(len(c) for c in counts[:-1])])
        keys, weights, targets = [np.arange(self.kinds)], [np.log10(chance)], []
        fail, fail_weight = [np.zeros(1, np.int64)], [np.zeros(1)]
        for level, (own, count) in enumerate(zip(found, counts)):
            last = own.place
            shorter = found[level - 1].at[last] if level else None
            if level:
                context = found[level - 1].at[last - 1]
                total = counts[level - 1][context]
                chance = (count + prior * chance[shorter]) / (total + prior)
                seen = count > 0
                keys.append(((offsets[level - 1] + context) * self.kinds + found[0].at[last])[seen])
                weights.append(np.log10(chance[seen]))
            if level < len(counts) - 1:
                state = np.where(count > 0, offsets[level] + np.arange(len(count)), 0)
                fail.append(offsets[level - 1] + shorter if level else np.zeros(len(count), np.int64))
                fail_weight.append(np.log10(prior / (count + prior)))
            else:
                # The longest sequences are no states; their last words lead on.
                state = offsets[level - 1] + shorter if level else np.zeros(len(count), np.int64)
            if level:  # an end leads back to the start
                state = np.where(found[0].at[last] == END, offsets[0] + END, state)[seen]
            targets.append(state)
        self.start = int(offsets[0]) + END if len(counts) > 1 else 0
        self.arcs = dict(zip(np.concatenate(keys).tolist(), range(sum(map(len, keys)))))
        self.weights, self.targets = np.concatenate(weights).tolist(), np.concatenate(targets).tolist()
        self.fail, self.fail_weight = np.concatenate(fail).tolist(), np.concatenate(fail_weight).tolist()

    def score(self, words: list[int]) -> float:
        """The log10 probability of a text's words, its end included."""
        arcs, weights, targets, fail, fail_weight, kinds = (
            self.arcs.get, self.weights, self.targets, self.fail, self.fail_weight, self.kinds
        )
        state, total = self.start, 0.0
        for word in words:
            arc = arcs(state * kinds + word)
            while arc is None:
                total += fail_weight[state]
                state = fail[state]
                arc = arcs(state * kinds + word)
            total += weights[arc]
            state = targets[arc]
        return total


BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, vocabulary binary, words binary, trained long, size long"


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as numbers of words, many texts a row; ``lengths`` and ``size`` count the ends as well."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seq, size, parts = TaskContext.get().partitionId() << 32, 0, []

        def block() -> pa.RecordBatch:
            doc_ids, held, lengths, words = (np.concatenate(x) if k else sum(x, []) for k, x in enumerate(zip(*parts)))
            texts_end = np.cumsum(lengths)
            names, counts = np.unique(words, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
            number = np.empty(len(names), np.int64)
            number[order] = np.arange(len(names))
            stream = np.full(lengths.sum(), END)
            inside = np.ones(len(stream), dtype=bool)
            inside[texts_end - 1] = False
            stream[inside] = number[np.searchsorted(names, words)] + 1
            values = [[seq], [doc_ids], [held], [lengths], [names[order].tobytes()], [pack(stream)], [int(lengths[~held].sum())], [len(stream)]]
            return pa.record_batch([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in chunks(batches):
            words = Words(batch.column("text"), SPACED)
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            parts.append((batch.column("doc_id").to_pylist(), held, words.counts() + 1, words.hashes()))
            size += len(words.starts) + len(held)
            if size >= BLOCK_WORDS:
                yield block()
                seq, size, parts = seq + 1, 0, []
        if parts:
            yield block()

    schema = pa.schema([
        ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
        ("vocabulary", pa.binary()), ("words", pa.binary()), ("trained", pa.int64()), ("size", pa.int64()),
    ])
    return docs.mapInArrow(cut, BLOCKS)


def _open(vocabulary: bytes, words: bytes, order: int) -> tuple[np.ndarray, list[Sequences]]:
    """The stream of a block, led by an end, and its sequences."""
    stream = np.concatenate([[END], unpack(words)])
    return stream, find_sequences(stream, np.concatenate([np.zeros(1, np.uint64), np.frombuffer(vocabulary, np.uint64)]), order)


def _by_bucket(found: list[Sequences], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of a block in the order of their buckets, and where each bucket starts."""
    bucket = np.concatenate([x.hashes for x in found]) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def score_texts(docs: DataFrame, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Score every text by a model of all texts of ``docs`` (doc_id, text, held_out) that are not held out.

    Returns doc_id, held_out, n_tokens (words and the end of the text), n_known (of them, those that
    training texts hold), train_tokens (of all training texts), base_score (log10 probability by
    word frequencies alone) and score (by the model). Words are runs of anything but white space,
    with A-Z as small letters. Null and empty texts consist of their end. A null ``held_out`` counts
    as false. Repeated rows are separate documents; further columns are left out.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = materialize(_blocks(chosen))
    size, trained = blocks.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    buckets = max(1, -(-order * size // BUCKET_SEQUENCES))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stream, found = _open(row["vocabulary"], row["words"], order)
                learned = np.concatenate([[False], np.repeat(~np.array(row["held_out"], bool), row["lengths"])])
                counts = np.concatenate([np.bincount(x.at[learned & (x.at >= 0)], minlength=len(x.place)) for x in found])
                hashes = np.concatenate([x.hashes for x in found])
                single = np.arange(len(hashes)) < len(found[0].place)
                by_bucket, starts = _by_bucket(found, buckets)
                spans = [(b, by_bucket[x:y]) for b, (x, y) in enumerate(zip(starts, starts[1:])) if y > x]
                yield pa.record_batch(
                    [
                        pa.array([row["block"]] * len(spans), pa.int64()),
                        pa.array([b for b, _ in spans], pa.int64()),
                        pa.array([hashes[x].tobytes() for _, x in spans], pa.binary()),
                        pa.array([pack(counts[x]) for _, x in spans], pa.binary()),
                        pa.array([int(single[x].sum()) for _, x in spans], pa.int64()),
                    ],
                    ["block", "bucket", "hashes", "counts", "single"],
                )

    def add_up(asked: pa.Table) -> pa.Table:
        rows = asked.select(["hashes", "counts", "single"]).to_pylist()
        hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
        counts = np.concatenate([unpack(r["counts"]) for r in rows])
        _, kind = np.unique(hashes, return_inverse=True)
        totals = np.bincount(kind, counts).astype(np.int64)
        ends = np.cumsum([len(r["hashes"]) // 8 for r in rows])
        starts = np.concatenate([[0], ends[:-1]])
        words = np.unique(np.concatenate([kind[a : a + r["single"]] for a, r in zip(starts, rows)]))
        known = [int(np.count_nonzero(totals[words]))] + [0] * (len(rows) - 1)
        answers = [pack(totals[kind[a:b]]) for a, b in zip(starts, ends)]
        return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"), "totals": pa.array(answers, pa.binary()), "known": pa.array(known, pa.int64())})

    asked = blocks.select("block", "held_out", "lengths", "vocabulary", "words").mapInArrow(
        ask, "block long, bucket long, hashes binary, counts binary, single long"
    )
    answers = materialize(asked.groupBy("bucket").applyInArrow(add_up, "block long, bucket long, totals binary, known long"))
    known = answers.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        stream, found = _open(row["vocabulary"], row["words"], order)
        by_bucket, _ = _by_bucket(found, buckets)
        totals = np.empty(len(by_bucket), np.int64)
        totals[by_bucket] = np.concatenate([unpack(x) for x in answer.sort_by("bucket").column("totals").to_pylist()])
        counts = np.split(totals, np.cumsum([len(x.place) for x in found])[:-1])
        automaton = BackoffAutomaton(found, counts, trained, known, prior)
        ends = np.cumsum(row["lengths"])
        starts = ends - row["lengths"]
        words = stream[1:]
        base = np.log10(counts[0] + UNSEEN) - np.log10(trained + UNSEEN * (known + 1))
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": pa.array(row["lengths"], pa.int64()),
            "n_known": pa.array(np.add.reduceat((counts[0] > 0)[words].astype(np.int64), starts)),
            "train_tokens": pa.array([trained] * len(ends), pa.int64()),
            "base_score": pa.array(np.add.reduceat(base[words], starts)),
            "score": pa.array([automaton.score(words[a:b].tolist()) for a, b in zip(starts.tolist(), ends.tolist())], pa.float64()),
        })

    return blocks.drop("trained", "size").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
