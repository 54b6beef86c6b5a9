"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message and then pairs of a user's and an
assistant's message. Messages are kept (cost 0), given the other role (1) or deleted (2), which blank
and repeated ones must be; empty messages can be inserted (5), and a truncated one that stays costs 5.

What an edit of a stretch of messages costs depends only on its roles and faults, on the state in
which the grammar above enters it, and on the state in which it leaves it. So every kind of message
is a small matrix of costs, and a stretch is the min-plus product of its messages. Conversations
consist of much the same stretches: Re-Pair replaces the most frequent pair of neighbours by a new
symbol until none is frequent, over all conversations at hand, and each symbol's matrix is worked
out once. Each entry also has the edits' letters, as a rope that shares the ropes of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.words import chunks
from lookback.session import materialize

#: Messages of a stretch at most; long conversations consist of many.
STRETCH = 4096
#: Messages whose stretches share one grammar.
SHARED_MESSAGES = 100_000

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"
#: What may come next: anything, or after a system, user's or assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The roles by their initials, numbered like the state that each leads to; 0 is any other.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

# A rope is a string or a pair of ropes. Costs maps (state before, state after) to (cost, rope).
Rope = str | tuple
Costs = dict[tuple[int, int], tuple[int, Rope]]


def spell(rope: Rope) -> str:
    """The letters of a rope."""
    letters, open_ = [], [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            open_ += [part[1], part[0]]
    return "".join(letters)


def _offer(costs: Costs, key: tuple[int, int], cost: int, rope: Rope) -> None:
    """Keep the cheaper edits; among equally cheap ones those whose letters come first."""
    known = costs.get(key)
    if known is None or cost < known[0] or (cost == known[0] and spell(rope) < spell(known[1])):
        costs[key] = cost, rope


def then(first: Costs, second: Costs) -> Costs:
    """The min-plus product: the cheapest edits of two stretches in a row.

    Equally cheap edits of one stretch never begin with each other, since more letters for the same
    messages are insertions. So the first in order for each part is the first for both.
    """
    out: Costs = {}
    for (a, b), (cost, rope) in first.items():
        for c in range(4):
            more = second.get((b, c))
            if more is not None:
                _offer(out, (a, c), cost + more[0], (rope, more[1]) if rope and more[1] else rope or more[1])
    return out


def _insertions() -> Costs:
    costs: Costs = {(s, s): (0, "") for s in range(4)}
    for state in range(4):
        at = state
        for n in (1, 2):
            at = ASSISTANT if at == USER else USER
            _offer(costs, (state, at), n * INSERT, "I" * n)
    return costs


INSERTIONS = _insertions()


def message_costs(role: int, truncated: bool, must_go: bool) -> Costs:
    """One message, with any insertions before it."""
    costs: Costs = {}
    for state, next_roles in FOLLOWS.items():
        _offer(costs, (state, state), DELETE, "D")
        for after in () if must_go else next_roles:
            if after == role:
                _offer(costs, (state, after), TRUNCATED * truncated, "K")
            elif after != SYSTEM:
                _offer(costs, (state, after), RETYPE + TRUNCATED * truncated, "R")
    return then(INSERTIONS, costs)


#: By role + 4 * fault, the fault being 0 for none, 1 for truncated, 2 for blank or repeated.
MESSAGES = [message_costs(k % 4, k // 4 == 1, k // 4 == 2) for k in range(12)]


def re_pair(stretches: list[bytes], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Rules for new symbols from ``symbols`` on, and the stretches written with them.

    A pair gets a rule while it occurs at least three times, since a rule takes a product itself.
    """
    text = np.frombuffer(b"".join(stretches), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(stretches)), [len(s) for s in stretches])
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        size = symbols + len(rules)
        pairs = np.where(owner[1:] == owner[:-1], text[:-1] * size + text[1:], -1)
        kinds, counts = np.unique(pairs, return_counts=True)
        counts[kinds < 0] = 0
        best = kinds[np.argmax(counts)]
        places = np.flatnonzero(pairs == best)
        if best // size == best % size:  # in a row of equal symbols, every other place is taken
            row = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            offset = np.arange(len(places)) - np.repeat(row, np.diff(np.append(row, len(places))))
            places = places[offset % 2 == 0]
        if best < 0 or len(places) < 3:
            break
        text[places] = size
        text, owner = np.delete(text, places + 1), np.delete(owner, places + 1)
        rules.append((int(best // size), int(best % size)))
    return rules, np.split(text, np.searchsorted(owner, np.arange(1, len(stretches))))


def stretch_costs(stretches: list[bytes]) -> list[Costs]:
    """The costs of each stretch of message kinds, by one grammar for all."""
    rules, written = re_pair(stretches, len(MESSAGES))
    costs = list(MESSAGES)
    for a, b in rules:  # a rule only uses symbols before it
        costs.append(then(costs[a], costs[b]))
    out = []
    for symbols in written:
        total = costs[symbols[0]]
        for symbol in symbols[1:].tolist():
            total = then(total, costs[symbol])
        out.append(total)
    return out


ORDER = ["turn", "role", "hash_1", "hash_2"]


def _keyed(turns: DataFrame) -> DataFrame:
    """The messages with hashes of their texts, which also order messages of one turn and role."""
    filled = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return filled.withColumns({"hash_1": F.xxhash64("text"), "hash_2": F.xxhash64(F.lit(1), "text")})


def find_faults(turns: DataFrame) -> DataFrame:
    """Messages without their texts: conv_id, turn, role, hashes, ``copies`` in this turn, and faults.

    ``initial`` numbers the role. ``blank`` and ``truncated`` tell about the text, and ``repeated``
    whether an earlier turn has the same role and text. Copies within a turn repeat the first one.
    """
    end = F.rtrim("text", F.lit(SPACES))
    initial = F.lit(0)
    for letter, number in INITIALS.items():
        initial = F.when(F.startswith("role", F.lit(letter)), number).otherwise(initial)
    marked = _keyed(turns).select(
        "conv_id", *ORDER, initial.alias("initial"), (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated")
    )
    messages = marked.groupBy(*marked.columns).agg(F.count(F.lit(1)).alias("copies"))
    same = ["conv_id", "role", "hash_1", "hash_2"]
    # Only messages of several turns have a row here. Their first turn is the least; null comes first.
    first = messages.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select(*[F.col(c).alias(f"first_{c}") for c in same], "first")
    met = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in same]
    repeated = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    return messages.join(first, met, "left").select(*messages.columns, repeated.alias("repeated"))


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """Per conversation of ``find_faults``: illegal (neighbours of wrong roles), cost and audit.

    ``audit`` has a letter for each edit in order: Keep, Rerole, Delete or Insert.
    """
    fault = F.when(F.col("blank") | F.col("repeated"), 2).when(F.col("truncated"), 1).otherwise(0)
    # Many copies are several rows; all but the first copy must go.
    rows = faults.select(
        "conv_id", *ORDER, "initial", fault.alias("fault"), "copies", F.explode(F.expr(f"sequence(0, (copies - 1) div {STRETCH})")).alias("piece")
    ).select(
        "conv_id", *ORDER, "piece", "initial", F.when(F.col("piece") == 0, F.col("fault")).otherwise(2).alias("fault"),
        F.least(F.lit(STRETCH), F.col("copies") - STRETCH * F.col("piece")).alias("copies"),
    )
    # A range may end within a conversation, so one conversation can span many tasks.
    place = ["conv_id", *ORDER, "piece"]
    ordered = rows.repartitionByRange(*place).sortWithinPartitions(*place).select("conv_id", "initial", "fault", "copies")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, parts, size = TaskContext.get().partitionId(), 0, [], 0

        def stretches() -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            copies = table.column("copies").to_numpy()
            row = np.repeat(np.arange(len(copies)), copies)
            initial, fault = (table.column(c).to_numpy()[row] for c in ("initial", "fault"))
            fault[1:][row[1:] == row[:-1]] = 2
            ids = table.column("conv_id")
            known, number = ids.is_valid().to_numpy(), ids.fill_null(0).to_numpy()
            new = np.concatenate([[True], (number[1:] != number[:-1]) | (known[1:] != known[:-1])])[row]
            new[1:] &= row[1:] != row[:-1]
            first = np.flatnonzero(new)
            # Long conversations are cut, too.
            starts = np.sort(np.concatenate([first, *[np.arange(a + STRETCH, b, STRETCH) for a, b in zip(first, [*first[1:], len(row)]) if b - a > STRETCH]]))
            ends = np.append(starts[1:], len(row))
            wrong = np.ones(len(row), np.int64)
            for a, b in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)):
                wrong[1:][(initial[:-1] == a) & (initial[1:] == b)] = 0
            wrong[starts] = 0
            codes = (initial + 4 * fault).astype(np.uint8).tobytes()
            kinds: dict[bytes, int] = {}
            kind = [kinds.setdefault(codes[a:b], len(kinds)) for a, b in zip(starts.tolist(), ends.tolist())]
            paths = [[{"a": a, "b": b, "cost": cost, "audit": spell(rope)} for (a, b), (cost, rope) in costs.items()] for costs in stretch_costs(list(kinds))]
            return pa.record_batch(
                [
                    ids.combine_chunks().take(pa.array(row[starts])), pa.array([part] * len(starts), pa.int32()), pa.array(range(seq, seq + len(starts)), pa.int64()),
                    pa.array(initial[starts], pa.int32()), pa.array(initial[ends - 1], pa.int32()), pa.array(np.add.reduceat(wrong, starts)),
                    pa.array(paths, path).take(pa.array(kind)),
                ],
                ["conv_id", "part", "seq", "first", "last", "illegal", "paths"],
            )

        path = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        for batch in batches:
            if batch.num_rows:
                parts.append(batch)
                size += int(batch.column("copies").to_numpy().sum())
            if size >= SHARED_MESSAGES:
                done = stretches()
                yield done
                seq, parts, size = seq + done.num_rows, [], 0
        if parts:
            yield stretches()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list = []  # conversation, last role, illegal neighbours, costs from the start on

        def close() -> list[tuple]:
            if not open_:
                return []
            costs = then(open_[3], INSERTIONS)
            cost, rope = min((costs[START, s][0], spell(costs[START, s][1])) for s in (START, ASSISTANT) if (START, s) in costs)
            return [(open_[0], open_[2], cost, rope)]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["conv_id", "illegal", "cost", "audit"])

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                costs = {(p["a"], p["b"]): (p["cost"], p["audit"]) for p in row["paths"]}
                if not open_ or open_[0] != row["conv_id"]:
                    done += close()
                    open_ = [row["conv_id"], row["last"], row["illegal"], {k: v for k, v in costs.items() if k[0] == START}]
                else:
                    legal = (open_[1], row["first"]) in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
                    open_ = [open_[0], row["last"], open_[2] + row["illegal"] + (not legal), then(open_[3], costs)]
            yield table(done)
        yield table(close())

    cuts = ordered.mapInArrow(cut, "conv_id long, part int, seq long, first int, last int, illegal long, paths array<struct<a:int,b:int,cost:long,audit:string>>")
    together = cuts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "seq")
    return together.mapInArrow(join, "conv_id long, illegal long, cost long, audit string")


REPAIRED = "conv_id long, position long, edit string, role string, text string"


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired messages: conv_id, position (from 0), edit (K, R or I), role and text.

    ``edits`` is the result of ``cheapest_edits`` for ``turns``. The messages of a conversation come
    one after another, in order. A task reads them as a stream and holds one batch at a time.
    """
    none = F.lit(None)
    lead = edits.select("conv_id", F.lit(0).alias("kind"), none.cast("long").alias("turn"), none.cast("string").alias("role"), F.col("audit").alias("text"), none.cast("long").alias("hash_1"), none.cast("long").alias("hash_2"))
    both = lead.unionByName(_keyed(turns).withColumn("kind", F.lit(1)))
    streams = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER).select("conv_id", "kind", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, position, state, out = None, "", 0, 0, START, []

        def emit(edit: str, role: str, text: str) -> None:
            nonlocal position, state
            out.append((conv_id, position, edit, role, text))
            position, state = position + 1, INITIALS[role[0]]

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                emit("I", "assistant" if state == USER else "user", "")
                at += 1

        def table() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            return pa.record_batch([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], ["conv_id", "position", "edit", "role", "text"])

        for batch in chunks(batches):
            for row_id, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                insert()
                if kind == 0:
                    conv_id, audit, at, position, state = row_id, text, 0, 0, START
                    continue
                edit, at = audit[at], at + 1
                if edit == "K":
                    emit(edit, role, text)
                elif edit == "R":
                    emit(edit, "assistant" if state == USER else "user", text)
            yield table()
            out.clear()
        insert()
        yield table()

    return streams.mapInArrow(repair, REPAIRED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair all conversations of ``turns`` (conv_id, turn, role, text); see ``apply_edits`` for the result.

    Messages are ordered by turn, a null turn first, then by role and a fixed order of texts. Null
    roles and texts count as empty, and an empty role is never right; all rows with a null conv_id are one conversation. Conversations
    of which nothing stays give no rows. Further columns are left out.
    """
    return apply_edits(turns, materialize(cheapest_edits(find_faults(turns))))


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: gaps, blank, duplicate, truncated, illegal, cost, audit and repaired_sha256.

    ``gaps`` counts the missing turn numbers. A message counts for its first fault only. The checksum
    is that of the repaired messages as lines ``role:text``.
    """
    faults = materialize(find_faults(turns))
    edits = materialize(cheapest_edits(faults))

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in chunks(batches):
            done = []
            for conv_id, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    done += [(last, digest.hexdigest())] if digest else []
                    last, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            yield pa.record_batch([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["sum_id", "sha256"])
        if digest:
            yield pa.record_batch([pa.array([last], pa.int64()), pa.array([digest.hexdigest()])], ["sum_id", "sha256"])

    sums = apply_edits(turns, edits).mapInArrow(checksums, "sum_id long, sha256 string")
    copies, blank, repeated = F.col("copies"), F.col("blank"), F.col("repeated")
    counts = {
        "blank": F.when(blank, copies).otherwise(0),
        "duplicate": F.when(blank, 0).when(repeated, copies).otherwise(copies - 1),
        "truncated": (~blank & ~repeated & F.col("truncated")).cast("long"),
    }
    by_turn = faults.groupBy("conv_id", "turn").agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    totals = by_turn.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.sum(name).alias(name) for name in counts])
    edits = edits.withColumnRenamed("conv_id", "edit_id")
    return (
        totals.join(edits, F.col("conv_id").eqNullSafe(F.col("edit_id")))
        .join(sums, F.col("conv_id").eqNullSafe(F.col("sum_id")), "left")
        .select("conv_id", "gaps", *counts, "illegal", "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    )
