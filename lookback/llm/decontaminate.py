"""Find and remove passages of benchmark items in training texts.

The words of all items go into one generalised suffix automaton. The words of each document are
streamed through it; at every word it tells the longest passage ending there that some item also
holds. Where that is at least ``window`` words, the last ``window`` words are a copied window.
An item shorter than the window counts only as a whole.

Words are named by 64-bit hashes. Only stretches of words whose neighbouring pairs all occur in
items can hold a window, so only those are streamed; array operations find them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.words import ALPHANUMERIC, Words, chunks
from lookback.session import materialize

#: Consecutive words that count as copied.
WINDOW = 10
#: Item words in one automaton; more items than that are searched in several passes.
AUTOMATON_WORDS = 1_000_000


class ItemAutomaton:
    """Generalised suffix automaton over word sequences, with the items of each window."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], window: int):
        items = [(item, words) for item, words in items if len(words)]
        everything = np.concatenate([words for _, words in items]) if items else np.zeros(0, np.uint64)
        self.window = window
        self.vocabulary = np.unique(everything)
        coded = [(item, np.searchsorted(self.vocabulary, words)) for item, words in items]
        pairs = [words[:-1] * len(self.vocabulary) + words[1:] for _, words in coded]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        self.shortest = min([window, *(len(words) for _, words in coded)])
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, words.tolist()) for item, words in coded]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Windows by state: (words, items). A state stands for all passages of certain lengths.
        self.windows: dict[int, tuple[int, set]] = {}
        for item, words in coded:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= size:
                    found = state
                    while self.length[self.link[found]] >= size:
                        found = self.link[found]
                    self.windows.setdefault((found, size), (size, set()))[1].add(item)
        # From each state, the states up its suffix links that hold windows.
        self.found: list[list[tuple[int, set]]] = [[] for _ in self.next]
        by_state: dict[int, list[tuple[int, set]]] = {}
        for (state, _), entry in self.windows.items():
            by_state.setdefault(state, []).append(entry)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.found[self.link[state]]
            self.found[state] = above + by_state[state] if state in by_state else above

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
        else:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        shorter = self._state(self.length[last] + 1, dict(self.next[known]))
        self.link[shorter], self.link[known] = self.link[known], shorter
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all words (-1: in no item) and the stretches [start, end) that may hold windows."""
        if not len(self.vocabulary) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        codes[self.vocabulary[codes] != hashes] = -1
        joined = np.zeros(len(codes) + 1, dtype=bool)  # joined[i]: words i - 1 and i are neighbours in an item
        both = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        if len(both) and len(self.pairs):
            pairs = codes[both] * len(self.vocabulary) + codes[both + 1]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            joined[both[self.pairs[at] == pairs] + 1] = True
        joined[first] = False
        known = codes >= 0
        starts = np.flatnonzero(known & ~joined[:-1])
        ends = np.flatnonzero(known & ~joined[1:]) + 1
        long = ends - starts >= self.shortest
        return codes, starts[long], ends[long]

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """(start, end, items) of every window in a stretch of word codes."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            for size, items in self.found[state]:
                if size <= length:
                    yield i + 1 - size, i + 1, items


def _automata(items: DataFrame, window: int) -> list[ItemAutomaton]:
    """Automata of at most AUTOMATON_WORDS words each (or one item)."""
    out, group, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        words = Words(pa.array([row.text]), ALPHANUMERIC).hashes()
        if group and size + len(words) > AUTOMATON_WORDS:
            out.append(ItemAutomaton(group, window))
            group, size = [], 0
        group.append((row.item_id, words))
        size += len(words)
    return [*out, ItemAutomaton(group, window)]


def mark_copied_words(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the words that benchmark items also hold.

    Added columns: ``n_words``; ``hit_starts`` and ``hit_ends``, the merged word ranges that lie
    inside a copied window; ``hit_items``, the distinct ids (as text) of the items whose windows
    occur. Null and empty texts have no words. Items without words find nothing; the windows of
    items with a null id count, the id does not. Repeated rows stay, each with its own result.
    Other columns pass through; columns named like an added one are replaced.
    """
    added = {"n_words": "long", "hit_starts": "array<long>", "hit_ends": "array<long>", "hit_items": "array<string>"}
    kept = docs.drop(*added)
    out = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()})
    context = docs.sparkSession.sparkContext
    automata = _automata(items, window)
    for k, automaton in enumerate(automata):
        shared = context.broadcast(automaton)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                yield _mark(batch, shared.value)

        out = out.mapInArrow(scan, out.schema)
        if k + 1 < len(automata):
            out = materialize(out)
    return out


def _mark(batch: pa.RecordBatch, automaton: ItemAutomaton) -> pa.RecordBatch:
    words = Words(batch.column("text"), ALPHANUMERIC)
    codes, starts, ends = automaton.stretches(words.hashes(), words.first)
    texts = np.searchsorted(words.first, starts, side="right") - 1
    ranges: dict[int, list[tuple[int, int]]] = {}
    found: dict[int, set] = {}
    for text, start, end in zip(texts.tolist(), starts.tolist(), ends.tolist()):
        base = start - int(words.first[text])
        for a, b, items in automaton.hits(codes[start:end].tolist()):
            ranges.setdefault(text, []).append((base + a, base + b))
            found.setdefault(text, set()).update(items)
    columns = {name: batch.column(name) for name in batch.schema.names}
    earlier = [columns[c].to_pylist() for c in ("hit_starts", "hit_ends", "hit_items")]
    hit_starts, hit_ends, hit_items = [], [], []
    for i in range(batch.num_rows):
        spans = sorted(ranges.get(i, []) + list(zip(earlier[0][i] or [], earlier[1][i] or [])))
        merged: list[list[int]] = []
        for a, b in spans:
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(b, merged[-1][1])
            else:
                merged.append([a, b])
        hit_starts.append([a for a, _ in merged])
        hit_ends.append([b for _, b in merged])
        hit_items.append(sorted((found.get(i, set()) | set(earlier[2][i] or [])) - {None}))
    columns["n_words"] = pa.array(words.counts(), pa.int64())
    for name, values in (("hit_starts", hit_starts), ("hit_ends", hit_ends), ("hit_items", hit_items)):
        columns[name] = pa.array(values, batch.schema.field(name).type)
    return pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated (see mark_copied_words)."""
    marked = mark_copied_words(docs.select("doc_id", "text"), items.select("item_id", "text"), window)
    hit = F.aggregate(
        F.zip_with("hit_starts", "hit_ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, x: total + x
    )
    return marked.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_starts") > 0).alias("contaminated"),
    )


def remove_copied_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.8
) -> DataFrame:
    """``docs`` without the benchmark passages in their texts.

    Each range of copied words is cut from the text, with one space left between its neighbours.
    Documents whose words are copied for more than ``max_share`` go as a whole. Texts without
    copied words, null and empty ones included, stay exactly as they are, as do all other columns
    (an ``n_chars`` column follows the new text).
    """
    marked = mark_copied_words(docs, items, window)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            touched = batch.filter(pa.array([bool(x) for x in batch.column("hit_starts").to_pylist()]))
            whole = batch.filter(pa.array([not x for x in batch.column("hit_starts").to_pylist()]))
            yield whole.select(names)
            texts, keep, sizes = [], [], []
            words = Words(touched.column("text"), ALPHANUMERIC)
            for i, (starts, ends) in enumerate(
                zip(touched.column("hit_starts").to_pylist(), touched.column("hit_ends").to_pylist())
            ):
                at, parts, first = int(words.offsets[i]), [], int(words.first[i])
                for a, b in zip(starts, ends):
                    parts.append(words.data[at : words.starts[first + a]].tobytes().decode())
                    at = int(words.ends[first + b - 1])
                parts.append(words.data[at : words.offsets[i + 1] - 1].tobytes().decode())
                texts.append(" ".join(p.strip() for p in parts if p.strip()))
                sizes.append(len(texts[-1]))
                share = sum(ends) - sum(starts)
                keep.append(share <= max_share * int(words.first[i + 1] - first))
            columns = {name: touched.column(name) for name in names}
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array(sizes).cast(batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names).filter(pa.array(keep, pa.bool_()))

    return marked.mapInArrow(cut, docs.schema)

