"""Conversation repair against a search over all edits, on made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from lookback.llm import conversations
from lookback.llm.conversations import re_pair, repair_conversations, repair_report

SOUND = re.compile("(s?(ua)+)?")


def cheapest(messages):
    """(cost, audit, repaired) by Dijkstra's algorithm over whole audits."""
    seen, faults, wrong = set(), [], 0
    for k, (_, role, text) in enumerate(messages):
        last = re.findall("[^\x20\x09-\x0d]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last[0] in ".!?" else "truncated")
        seen.add((role, text))
        wrong += k > 0 and messages[k - 1][1][:1] + role[:1] not in ("su", "ua", "au")
    open_, done = [(0, "", 0, "", ())], set()
    while open_:
        cost, audit, k, roles, repaired = heapq.heappop(open_)
        if (k, roles[-1:]) in done:
            continue
        if k == len(messages) and SOUND.fullmatch(roles):
            return cost, audit, repaired, faults, wrong
        done.add((k, roles[-1:]))
        steps = [(5, "I", k, r, "") for r in ("user", "assistant")]
        if k < len(messages):
            _, role, text = messages[k]
            steps.append((2, "D", k + 1, None, None))
            if faults[k] in ("", "truncated"):
                more = 5 * (faults[k] == "truncated")
                steps += [(more, "K", k + 1, role, text), *((1 + more, "R", k + 1, r, text) for r in ("user", "assistant"))]
        for price, letter, after, role, text in steps:
            if role is None:
                heapq.heappush(open_, (cost + price, audit + letter, after, roles, repaired))
            # Every sound beginning can be completed by more messages.
            elif role and any(SOUND.fullmatch(roles + role[:1] + rest) for rest in ("", "a", "ua")):
                heapq.heappush(open_, (cost + price, audit + letter, after, roles + role[:1], (*repaired, f"{role}:{text}")))


def _conversations():
    draw = random.Random(2)
    for conv_id in range(300):
        n = draw.choice([1, 2, 3, 5, 9, 14])
        roles = draw.choice([["system", "user", "assistant"] + ["user", "assistant"] * 6, ["user", "assistant"] * 7, draw.choices(["user", "assistant", "system", "tool", ""], k=n)])
        texts = ["Fine.", "Is it?", "cut off", " \n", "", "Ja!\t", "Oui", *[f"{k}." for k in range(20)]]
        yield conv_id or None, [(k + draw.choice([0, 0, 0, 3]) if k else None, roles[k], draw.choice(texts)) for k in range(min(n, len(roles)))]


@pytest.mark.parametrize("stretch, shared", [(4096, 100_000), (3, 40)])
def test_repairs_are_the_cheapest(spark, monkeypatch, stretch, shared):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    monkeypatch.setattr(conversations, "SHARED_MESSAGES", shared)
    given = dict(_conversations())
    rows = [(conv_id, *m, "x") for conv_id, messages in given.items() for m in messages]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    got = {r.conv_id: r for r in repair_report(turns).collect()}
    repaired = {}
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r.position):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert got.keys() == given.keys()
    # The order of different texts of one turn and role is fixed, but of no meaning.
    order = {(r.turn, r.role, r.text): (r.hash_1, r.hash_2) for r in conversations._keyed(turns).collect()}
    for conv_id, messages in given.items():
        messages = sorted(messages, key=lambda m: (m[0] is not None, m[0] or 0, m[1], order[m]))
        cost, audit, kept, faults, wrong = cheapest(messages)
        numbers = [m[0] for m in messages if m[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        row = got[conv_id]
        assert (row.gaps, row.blank, row.duplicate, row.truncated) == (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")))
        assert (row.illegal, row.cost, row.audit) == (wrong, cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert repaired.get(conv_id, []) == list(kept)


def test_many_copies_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    many = turns.crossJoin(spark.range(10_000)).unionByName(spark.createDataFrame([(1, 1, None, None, 0)], "conv_id long, turn long, role string, text string, id long"), True)
    row = repair_report(many).first()
    assert (row.duplicate, row.blank, row.cost, row.audit) == (9999, 1, 20002, "D" * 10_001)
    assert repair_report(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0


def test_rules_spell_the_stretches():
    draw = random.Random(4)
    stretches = [bytes(draw.choices(range(3), k=draw.randint(1, 40))) for _ in range(50)] + [b"\1" * 33]
    rules, written = re_pair(stretches, 12)

    def spelled(symbol):
        return bytes([symbol]) if symbol < 12 else spelled(rules[symbol - 12][0]) + spelled(rules[symbol - 12][1])

    assert rules and [b"".join(map(spelled, s.tolist())) for s in written] == stretches
