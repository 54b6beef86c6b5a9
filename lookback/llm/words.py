"""Words and word shingles of whole Arrow text columns, found with array operations.

Texts are handled as UTF-8 bytes. A word is a longest run of bytes that the pattern does not
list as separators; separators are ASCII, so no character is ever cut. ASCII capitals count as
small letters. Words and shingles are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 22
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_codes(separators: bytes) -> np.ndarray:
    """A code for every byte: 0 for separators, the small letter for ASCII capitals."""
    codes = np.arange(256, dtype=np.uint8)
    codes[0] = 255  # never part of UTF-8, so free to stand for the zero byte
    codes[65:91] += 32
    codes[list(separators)] = 0
    return codes


#: Words are runs of anything but white space.
SPACED = byte_codes(b" \t\n\x0b\x0c\r")
#: Words are runs of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SEGMENT_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        tables = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            table = np.full(size, base & _MASK, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if size > SEGMENT_BYTES:
            return tuple(tables)  # for one very long word; not kept
        _powers[size] = tuple(tables)
    return _powers[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a space, and where each text starts (and the end)."""
    joined = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    width = np.int64 if pa.types.is_large_string(joined.type) else np.int32
    offsets = np.frombuffer(joined.buffers()[1], width)[joined.offset : joined.offset + len(joined) + 1].astype(np.int64)
    data = joined.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a text column: byte spans ``starts``/``ends``; text i holds words ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array, codes: np.ndarray):
        self.data, self.offsets = text_bytes(texts)
        self.codes = codes
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        inside[1:] = codes[self.data] != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over bounded stretches of the bytes."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(self.starts):
            begin = self.starts[at]
            upto = max(at + 1, int(np.searchsorted(self.ends, begin + SEGMENT_BYTES, side="right")))
            stretch = self.codes[self.data[begin : self.ends[upto - 1]]].astype(np.uint64)
            powers, inverse = _power_tables(len(stretch))
            stretch *= powers[: len(stretch)]
            local = self.starts[at:upto] - begin
            out[at:upto] = np.add.reduceat(stretch, local) * inverse[local]
            at = upto
        return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, in order, and where each text's shingles start.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(first)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    factor = 1
    factors = []
    for k in range(size):
        factor = factor * 0xD6E8FEB86659FD93 & _MASK
        factors.append(np.uint64(factor))
        rolled += padded[k : k + len(hashes)] * factors[-1]
    kept = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(kept)])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[first[i] : first[i + 1]]
        rolled[first[i]] = np.sum(own * np.array(factors[: len(own)]), dtype=np.uint64) + np.uint64(len(own))
    position = np.arange(starts[-1]) - np.repeat(starts[:-1], kept) + np.repeat(first[:-1], kept)
    return mix(rolled[position]), starts


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that the texts of each part take about ``most`` bytes (or are one text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # Python workers live on after their task
