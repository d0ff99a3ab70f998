"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from viewlens.llm import passages

SCHEMA = "doc_id bigint, text string, keys string"


def plain(rows, length):
    """Each row's number of words, of those taken out, and what is left, by looking at every window."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    first = {}
    for (doc_id, *_), own in zip(rows, words, strict=True):
        for i in range(len(own) - length + 1):
            key = tuple(own[i : i + length])
            first[key] = min(first.get(key, float("inf")), float("inf") if doc_id is None else doc_id)
    found = []
    for (doc_id, *_), own in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(own) - length + 1):
            if first[tuple(own[i : i + length])] < (float("inf") if doc_id is None else doc_id):
                gone |= set(range(i, i + length))
        left = " ".join(w for i, w in enumerate(own) if i not in gone)
        found.append((doc_id, len(own), len(gone), left))
    return found


def made_up(seed: int, n: int, vocabulary: int) -> list[tuple]:
    """Invented texts that share stretches of each other, with runs of one word."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            if texts:
                other = rng.choice(texts)
                at = rng.randrange(len(other) + 1)
                place = rng.randrange(len(words) + 1)
                words[place:place] = other[at : at + rng.randrange(40)]
        if rng.random() < 0.3:
            place = rng.randrange(len(words) + 1)
            words[place:place] = ["x"] * rng.randrange(30)
        texts.append(words)
    ids = rng.sample(range(10 * n), n)
    return [(i, rng.choice([" ", "\n", " \t "]).join(words), None) for i, words in zip(ids, texts, strict=True)]


@pytest.mark.parametrize(("seed", "vocabulary", "length"), [(1, 2, 13), (2, 50, 13), (3, 5000, 13), (4, 20, 4), (5, 3, 30)])
def test_equals_a_comparison_of_all_windows(spark, monkeypatch, seed, vocabulary, length):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 2000)
    rows = made_up(seed, 120, vocabulary)
    rows += [(5000, rows[0][1], None), (None, rows[1][1], None), (None, rows[1][1], None), (5001, None, "x"), (5002, "", "x"), (5003, " \n", "x")]
    rows += [(5004, "été übung " * 20, None), (5005, "übung été " * 20, None), (5006, "one word only", None), (5006, rows[2][1], None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in passages.without_repeats(docs, length).collect()]
    key = lambda row: (row[0] is None, row[0] or 0, row)
    assert sorted(got, key=key) == sorted(plain(rows, length), key=key)


def test_symbols_are_settled_by_the_words_given(spark):
    """Wherever a string occurs, the symbols that its words settle are the same."""
    rng = random.Random(7)
    shared = [rng.randrange(1, 4) for _ in range(40)]

    def names(before, after):
        block = passages.Block.__new__(passages.Block)
        block.words = np.array([*before, *shared, *after], np.uint64)
        block.docs = np.zeros(len(block.words), int)
        found = zip(*passages.symbols(block, 13)[:3])
        return {(n, a - len(before), b - len(before)) for n, a, b in found if a >= len(before) and b <= len(before) + len(shared)}

    for _ in range(50):
        around = [[rng.randrange(1, 4) for _ in range(rng.randrange(1, 9))] for _ in range(4)]
        assert names(*around[:2]) == names(*around[2:])


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert passages.without_repeats(docs).collect() == []


def test_report_on_stored_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(i, n, gone, digest(left)) for i, n, gone, left in plain(rows, 13)]
    assert sorted(map(tuple, passages.passage_report(spark, small_dir).collect())) == sorted(want)
