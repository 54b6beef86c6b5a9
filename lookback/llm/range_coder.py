"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks of ``BLOCK`` ids. Each block starts afresh and carries a checksum, so a
damaged block is noticed and harms no other. Within a block, every id is predicted from three
contexts: the last id seen after the same two ids (order 2), the last one seen after the same id
(order 1), and the ids' frequencies (order 0, counted once per call and stored up front). Weights
learned within the block mix the three into one distribution, which drives a carry-less range
coder. All blocks advance together, one id per step, as rows of arrays.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 2048
_SLOTS = 1024
_HEADER = struct.Struct("<4sQII")
_MAGIC = b"IDR1"
_SCALE = np.uint64(20)  # order-0 frequencies add up to 2^20
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 40)
_SIXTEEN, _SHIFT = np.uint64(16), np.uint64(48)
_FULL = np.uint64((1 << 64) - 1)


class _Mixer:
    """Predictions and mixing weights of ``lanes`` blocks; encoder and decoder keep equal ones."""

    def __init__(self, lanes: int):
        self.row = np.arange(lanes) * _SLOTS
        self.first = np.zeros(lanes * _SLOTS, dtype=np.int32)
        self.second = np.zeros(lanes * _SLOTS, dtype=np.int32)
        # For each event (order-2 id, order-1 id, neither) and whether both predictions agree.
        self.weights = np.ones(3 * 2 * lanes, dtype=np.uint64)
        self.last, self.before = np.zeros(lanes, dtype=np.int64), np.zeros(lanes, dtype=np.int64)

    def predict(self, active: int) -> tuple[np.ndarray, ...]:
        """(order-2 id, order-1 id, weight of each event) of the first ``active`` lanes."""
        row, mixed = self.row[:active], self.last[:active] * 40503
        self.slot1 = row + ((mixed >> 4) & (_SLOTS - 1))
        self.slot2 = row + (((mixed + self.before[:active] * 30011) >> 4) & (_SLOTS - 1))
        second, first = self.second[self.slot2], self.first[self.slot1]
        self.context = (row >> 9) + (second == first)
        size = len(self.weights) // 3
        return second, first, *(self.weights[self.context + size * k] for k in range(3))

    def learn(self, symbols: np.ndarray, event: np.ndarray) -> None:
        active = len(symbols)
        self.first[self.slot1] = symbols
        self.second[self.slot2] = symbols
        self.weights[self.context + (len(self.weights) // 3) * event] += np.uint64(16)
        self.before[:active] = self.last[:active]
        self.last[:active] = symbols


def _narrow(lo: np.ndarray, sp: np.ndarray, event: np.ndarray, w0: np.ndarray, w1: np.ndarray, w2: np.ndarray) -> None:
    """Keep the part of each interval that belongs to the event; ``sp`` is already one weight wide."""
    again, other = event == 1, event == 2
    lo += sp * (w0 * (again | other) + w1 * other)
    sp *= np.where(other, w2, np.where(again, w1, w0))


def _settled(lo: np.ndarray, sp: np.ndarray):
    """Shift 16 bits out of every interval that allows or needs it; yields (lanes, bits) until none does."""
    lanes = np.flatnonzero(((lo ^ (lo + sp)) < _TOP) | (sp < _BOTTOM))
    while len(lanes):
        l, s = lo[lanes], sp[lanes]
        # An interval that is small but spans a carry is cut back to where the carry would start.
        s = np.where((l ^ (l + s)) < _TOP, s, (~l + np.uint64(1)) & (_BOTTOM - np.uint64(1)))
        yield lanes, l >> _SHIFT
        l, s = l << _SIXTEEN, s << _SIXTEEN
        lo[lanes], sp[lanes] = l, s
        lanes = lanes[((l ^ (l + s)) < _TOP) | (s < _BOTTOM)]


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive integers in proportion to ``counts`` that add up to 2^20."""
    total = 1 << int(_SCALE)
    if len(counts) > total // 2:
        raise ValueError(f"more than {total // 2} different ids in one call")
    shares = 1 + (counts * ((total - len(counts)) / counts.sum())).astype(np.int64)
    shares[np.argmax(shares)] += total - shares.sum()
    return shares


def encode_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids; ``decode_ids`` gives them back exactly. No ids are fine, too."""
    ids = np.ascontiguousarray(ids, dtype=np.uint32)
    if not len(ids):
        return _HEADER.pack(_MAGIC, 0, 0, 0)
    if ids.max() < 1 << 22:
        counts = np.bincount(ids)
        known = np.flatnonzero(counts)
        counts = counts[known]
        places = np.zeros(known[-1] + 1, np.int64)
        places[known] = np.arange(len(known))
        symbols = places[ids]
    else:
        known, symbols, counts = np.unique(ids, return_inverse=True, return_counts=True)
    shares = _frequencies(counts)
    below = np.concatenate([[0], np.cumsum(shares)])[:-1].astype(np.uint64)
    shares = shares.astype(np.uint64)

    lanes = -(-len(ids) // BLOCK)
    grid = np.zeros(lanes * BLOCK, dtype=np.int64)
    grid[: len(ids)] = symbols
    grid = np.ascontiguousarray(grid.reshape(lanes, BLOCK).T)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, _FULL)
    room = 3 * BLOCK + 8
    out = np.zeros(lanes * room, dtype=np.uint16)
    at = np.arange(lanes) * room
    mixer = _Mixer(lanes)
    rest = len(ids) - (lanes - 1) * BLOCK
    for step in range(min(BLOCK, len(ids))):
        active = lanes if step < rest else lanes - 1
        now, lo, sp = grid[step, :active], low[:active], span[:active]
        second, first, *weights = mixer.predict(active)
        event = np.where(now == second, 0, np.where(now == first, 1, 2))
        sp //= weights[0] + weights[1] + weights[2]
        _narrow(lo, sp, event, *weights)
        missed = np.flatnonzero(event == 2)
        symbol = now[missed]
        part = sp[missed] >> _SCALE
        lo[missed] += part * below[symbol]
        sp[missed] = part * shares[symbol]
        mixer.learn(now, event)
        for moved, bits in _settled(lo, sp):
            place = at[moved]
            out[place] = bits
            at[moved] = place + 1
    for _ in range(4):
        out[at] = low >> _SHIFT
        at += 1
        low <<= _SIXTEEN

    table = zlib.compress(np.diff(known, prepend=0).astype("<u4").tobytes() + shares.astype("<u4").tobytes(), 6)
    raw = ids.astype("<u4").tobytes()
    checks = np.array([zlib.crc32(raw[i : i + 4 * BLOCK]) for i in range(0, len(raw), 4 * BLOCK)], dtype="<u4")
    at -= np.arange(lanes) * room
    body = out.reshape(lanes, room)[np.arange(room) < at[:, None]].astype("<u2").tobytes()
    return b"".join([_HEADER.pack(_MAGIC, len(ids), len(known), len(table)), table, at.astype("<u4").tobytes(), checks.tobytes(), body])


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` packed. A damaged block raises ValueError with its number."""
    magic, n, kinds, size = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a range-coded id file")
    if not n:
        return np.zeros(0, np.uint32)
    at = _HEADER.size
    table = np.frombuffer(zlib.decompress(data[at : at + size]), "<u4").astype(np.int64)
    known, shares = np.cumsum(table[:kinds]), table[kinds:].astype(np.uint64)
    below = np.concatenate([[0], np.cumsum(table[kinds:])])[:-1].astype(np.uint64)
    symbol_at = np.repeat(np.arange(kinds, dtype=np.int32), table[kinds:])
    lanes, at = -(-n // BLOCK), at + size
    units = np.frombuffer(data, "<u4", lanes, at).astype(np.int64)
    checks = np.frombuffer(data, "<u4", lanes, at + 4 * lanes)
    body = np.concatenate([np.frombuffer(data, "<u2", offset=at + 8 * lanes), np.zeros(4, np.uint16)]).astype(np.uint64)
    read = np.cumsum(units) - units

    low, span, code = np.zeros(lanes, np.uint64), np.full(lanes, _FULL), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << _SIXTEEN | body[read]
        read += 1
    grid = np.zeros((BLOCK, lanes), dtype=np.int64)
    mixer = _Mixer(lanes)
    rest = n - (lanes - 1) * BLOCK
    for step in range(min(BLOCK, n)):
        active = lanes if step < rest else lanes - 1
        lo, sp, co = low[:active], span[:active], code[:active]
        second, first, *weights = mixer.predict(active)
        sp //= weights[0] + weights[1] + weights[2]
        value = (co - lo) // sp
        event = (value >= weights[0]).astype(np.int64) + (value >= weights[0] + weights[1])
        _narrow(lo, sp, event, *weights)
        now = np.where(event == 0, second, first).astype(np.int64)
        missed = np.flatnonzero(event == 2)
        part = sp[missed] >> _SCALE
        place = np.minimum((co[missed] - lo[missed]) // part, np.uint64(len(symbol_at) - 1))
        symbol = symbol_at[place.astype(np.int64)]
        now[missed] = symbol
        lo[missed] += part * below[symbol]
        sp[missed] = part * shares[symbol]
        grid[step, :active] = now
        mixer.learn(now, event)
        for moved, _ in _settled(lo, sp):
            co[moved] = co[moved] << _SIXTEEN | body[np.minimum(read[moved], len(body) - 1)]
            read[moved] += 1
    ids = known[grid.T.reshape(-1)[:n]].astype(np.uint32)
    raw = ids.astype("<u4").tobytes()
    for block in range(lanes):
        if zlib.crc32(raw[4 * BLOCK * block : 4 * BLOCK * (block + 1)]) != checks[block]:
            raise ValueError(f"block {block} is damaged")
    return ids
