"""Write texts as range-coded token ids in document order, and read them back.

A token folder is a Parquet dataset with one row per segment of documents: ``part`` and ``seq``
order the segments, ``doc_ids`` and ``lengths`` tell the documents, and ``data`` holds their ids
packed by ``range_coder``. Parquet carries the bytes, so any store that Spark reaches will do.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lookback.llm.range_coder import decode_ids, encode_ids
from lookback.llm.words import chunks

#: A segment is closed at so many ids; a longer document makes a longer segment.
SEGMENT_IDS = 2_000_000
#: Words whose ids a task remembers at most.
REMEMBERED_WORDS = 300_000
#: A character that texts hardly ever hold; pieces with it are encoded on their own.
MARK = "\x01"

SEGMENTS = "part int, seq int, doc_ids array<long>, lengths array<long>, data binary"


class TextEncoder:
    """Encodes whole texts with a tokenizer of the tokenizers library.

    ``by_word`` is for tokenizers that drop white space and never join across it: texts are then
    cut at spaces and line ends, and every distinct piece is encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = by_word
        #: Ids of each piece as little-endian unsigned 32-bit integers, a tenth of the size of lists.
        self.known: dict[str, bytes] = {}
        mark = self._ids([MARK])[0]
        self.mark = int(mark[0]) if len(mark) == 1 else None

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode many pieces in one text, with marks between them whose ids show where each ends."""
        joined = [p for p in pieces if self.mark is not None and MARK not in p]
        for k in range(0, len(joined), 2000):
            group = joined[k : k + 2000]
            ids = self._ids([f" {MARK} ".join([*group, ""])])[0]
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) != len(group):  # the mark has no id of its own
                break
            raw, ends = ids.tobytes(), (4 * ends).tolist()
            for piece, a, b in zip(group, [-4, *ends], ends):
                self.known[piece] = raw[a + 4 : b]
        alone = [p for p in pieces if p not in self.known]
        self.known.update(zip(alone, (ids.tobytes() for ids in self._ids(alone))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return self._ids(texts)
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        distinct = set(itertools.chain.from_iterable(pieces))
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn([p for p in distinct if p not in self.known])
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, own)), "<u4") for own in pieces]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int | None = None, by_word: bool = False
) -> None:
    """Encode every text of ``docs`` (doc_id, text) into a new token folder, by ascending doc_id.

    ``tokenizer_json`` is the content of a tokenizers file; ``end_id`` is appended to each
    document. Null texts count as empty. Documents that share a doc_id are ordered by text; a
    null doc_id comes first. An existing folder is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    tail = np.array([] if end_id is None else [end_id], np.uint32)

    def segment(part: int, seq: int, doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        lengths = [len(x) for x in ids]
        columns = [[part], [seq], [doc_ids], [lengths], [encode_ids(np.concatenate(ids))]]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["part", "seq", "doc_ids", "lengths", "data"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value, by_word)
        part, seq, size, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in chunks(batches):
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                doc_ids.append(doc_id)
                ids.append(np.concatenate([own, tail]))
                size += len(ids[-1])
                if size >= SEGMENT_IDS:
                    yield segment(part, seq, doc_ids, ids)
                    seq, size, doc_ids, ids = seq + 1, 0, [], []
        if doc_ids:
            yield segment(part, seq, doc_ids, ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document of a token folder: doc_id, start (ids before it), n_tokens and ids_crc32.

    ``with_ids`` adds the ids themselves. The checksum is over the ids as little-endian unsigned
    32-bit integers. A damaged block fails the read.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = memoryview(decode_ids(row["data"]).astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                spans = list(zip((4 * starts).tolist(), (4 * ends).tolist()))
                columns = [
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array([row["seq"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([zlib.crc32(raw[a:b]) for a, b in spans], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(raw[a:b], "<u4").astype(np.int64) for a, b in spans], pa.list_(pa.int64())))
                yield pa.record_batch(columns, names)

    names = ["part", "seq", "doc_id", "inner", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    kinds = ["int", "int", "long", "long", "long", "long"] + ["array<long>"] * with_ids
    docs = segments.mapInArrow(unpack, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    # One row per segment of millions of ids, so this running sum is small.
    sizes = segments.select("part", "seq", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "seq", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return docs.join(offsets, ["part", "seq"]).select(
        "doc_id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
