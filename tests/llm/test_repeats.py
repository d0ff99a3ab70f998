"""Removed substrings against a plain comparison of all strings of the length."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from viewlens.llm import repeats


@pytest.mark.parametrize(("seed", "length"), [(1, 40), (2, 64), (3, 400)])
def test_removed_bytes(spark, seed, length):
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [noise(rng.randrange(length // 2, 3 * length)) for _ in range(12)]
    texts = [None, "", "a" * (length + 30), "a" * (length - 1), "xy" * length, noise(length), shared[0], shared[0]]
    for _ in range(60):
        parts = [rng.choice(shared)[rng.randrange(5) :] if rng.random() < 0.6 else noise(rng.randrange(length)) for _ in range(4)]
        texts.append("".join(parts))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, first string").repartition(4)
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    counts = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    result = repeats.without_repeats(docs, length).collect()
    assert len(result) == len(texts)
    for r in result:
        text = data[r.doc_id]
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        assert bytes(r.left) == bytes(b for b, g in zip(text, gone, strict=True) if not g), r.doc_id
        assert len(r.spans or []) == sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_passages_just_around_the_length(spark):
    rng = random.Random(0)
    noise = lambda low, high: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=rng.randrange(low, high)))
    texts = []
    for _ in range(4000):
        passage = noise(384, 460)
        texts += [noise(0, 200) + passage + noise(0, 200) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    counts = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    for r in repeats.without_repeats(docs).collect():
        text = texts[r.doc_id]
        starts = [i for i in range(len(text) - 399) if counts[text[i : i + 400]] > 1]
        left = text[: starts[0]] + text[starts[-1] + 400 :] if starts else text
        assert bytes(r.left).decode() == left, r.doc_id


def test_rows_without_doc_id_or_sharing_one(spark):
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = noise(900)
    rows = [
        (5, noise(2999) + "1" + passage), (5, "short"), (5, None), (6, passage + noise(100)), (None, noise(49) + "2" + passage),
        (None, noise(19) + "3" + passage[:600]), (None, None), *[(7, passage[::-1])] * 3,
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    result = repeats.without_repeats(docs).collect()
    expected = [(5, 3900, 3000), (5, 5, 5), (5, 0, 0), (6, 1000, 100), (None, 950, 50), (None, 620, 20), (None, 0, 0), *[(7, 900, 0)] * 3]
    assert sorted(((r.doc_id, r.n_bytes, len(r.left)) for r in result), key=str) == sorted(expected, key=str)


def test_no_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id int, text string")).collect() == []
