"""Periodic runs against a direct search for them; all texts are made up."""

import hashlib
import random
import re

import numpy as np

from lookback.llm.periodic_runs import collapse_runs, run_report, scan_lags

WORD = re.compile("[^\x20\x09-\x0d]+")


def runs_by_definition(words, least=12):
    n, found = len(words), []
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            own = words[i : i + length]
            if length >= max(least, 2 * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts():
    draw = random.Random(3)
    out = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "a b " * 40 + "b a " * 9, "A a " * 8, "x" * 5000, "long " * 3000]
    for k in range(150):
        words = [draw.choice("abcdefgh"[: draw.randint(2, 8)]) for _ in range(draw.randint(0, 70))]
        for _ in range(draw.randint(0, 3)):
            part = [f"w{draw.randint(0, 9)}" for _ in range(draw.randint(1, 40))]
            at = draw.randint(0, len(words))
            words[at:at] = (part * 6)[: draw.randint(len(part), 6 * len(part))]
        out.append(draw.choice([" ", "\n", "\t \r\n"]).join(words))
    return out + out[-3:]


def test_runs_and_collapsed_texts_equal_the_definition(spark):
    rows = [(i if i else None, text, "en") for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(got) == len(report) == len(rows)
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        runs = [(0, 3000, 1)] if len(words) == 3000 else runs_by_definition(words)
        assert [tuple(r) for r in got[doc_id].runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert got[doc_id].text == kept
        row = report[doc_id]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert run_report(docs.limit(0)).count() == 0


def test_probing_a_few_words_finds_runs_of_long_periods():
    draw = np.random.default_rng(8)
    for _ in range(30):
        words = draw.integers(0, 3, draw.integers(0, 260))
        period = draw.integers(30, 120)
        part = draw.integers(0, 40, period)
        long = np.concatenate([words, np.resize(part, draw.integers(2 * period, 4 * period)), words[:50]])
        assert scan_lags(long) == runs_by_definition(long.tolist())
