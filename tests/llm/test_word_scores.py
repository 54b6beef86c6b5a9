"""The n-gram model against its formula, worked out with plain dictionaries on made-up texts."""

import collections
import math
import random
import re

import numpy as np
import pytest

from lookback.llm import word_scores
from lookback.llm.word_scores import pack, score_texts, unpack

WORD = re.compile("[^\x20\x09-\x0d]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_scores(rows, order, prior):
    texts = [(doc_id, bool(held), [*WORD.findall((text or "").translate(SMALL)), None]) for doc_id, text, held in rows]
    counts, trained = collections.Counter(), 0
    for _, held, words in texts:
        if not held:
            trained += len(words)
            stream = [None, *words]
            for i in range(1, len(stream)):
                counts.update(tuple(stream[a : i + 1]) for a in range(max(0, i - order + 1), i + 1))
    known = len([g for g in counts if len(g) == 1])
    # What follows a context counts it once each, the start of a text included.
    followed = collections.Counter()
    for gram, n in counts.items():
        followed[gram[:-1]] += n

    def chance(context, word):
        if not context:
            return (counts[(word,)] + 0.1) / (trained + 0.1 * (known + 1))
        return (counts[(*context, word)] + prior * chance(context[1:], word)) / (followed[context] + prior)

    for doc_id, held, words in texts:
        stream = [None, *words]
        yield (
            doc_id, held, len(words), sum(counts[(w,)] > 0 for w in words), trained,
            sum(math.log10(chance((), w)) for w in words),
            sum(math.log10(chance(tuple(stream[max(0, i - order + 1) : i]), stream[i])) for i in range(1, len(stream))),
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_formula(spark, monkeypatch, order):
    draw = random.Random(order)
    vocabulary = ["a", "B", "b", "the", "The", "É", "é", "x,", "\x00"] + [f"w{i}" for i in range(12)]
    rows = [(i, " ".join(draw.choices(vocabulary[: draw.randint(2, 21)], k=draw.randint(0, 40))), i % 4 == 0) for i in range(60)]
    rows += [(60, None, False), (None, "\t\n a  a", None), (61, "unheard of", True), (61, "unheard of", True), (62, "z" * 9000, False), (63, "w1 " * 3000, False)]
    monkeypatch.setattr(word_scores, "BUCKET_SEQUENCES", 500)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, held_out boolean, size long")
    key = lambda r: (r[0] is None, r[0] or 0)
    got = sorted(map(tuple, score_texts(docs.repartition(3), order, 7.0).collect()), key=key)
    expected = sorted(plain_scores(rows, order, 7.0), key=key)
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    np.testing.assert_allclose([r[5:] for r in got], [r[5:] for r in expected], rtol=1e-9)
    if order == 2:
        assert score_texts(docs.limit(0)).count() == 0


def test_packed_numbers_come_back():
    for numbers in ([], [0], [255, 0, 256], [2**40, 1]):
        assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers
