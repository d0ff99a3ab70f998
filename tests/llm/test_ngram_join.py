"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from viewlens.llm import ngram_join


def family_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "a", "to"]) if rng.random() < 0.5 else "".join(rng.choices("abcdef", k=4))
    passage = " ".join(word() for _ in range(12))
    texts: list[str | None] = [None, "", " \n", " ", "One two", "one  TWO", "one two three", "é É", "É é"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(3, 150))]
        for _ in range(rng.randrange(1, 9)):
            new = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                new[rng.randrange(len(new))] = word()
            texts.append(" ".join(new + [passage] * rng.randrange(2)))
    return texts


def shingles(text: str | None, k: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected_groups(rows: list[tuple], k: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = [(i, shingles(t, k)) for i, t in rows]
    label = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {n: low if v == high else v for n, v in label.items()}
    return {i: (len(a), label[i]) for i, a in sets}


@pytest.mark.parametrize(("seed", "k", "percent", "block"), [(1, 4, 85, 3000), (2, 5, 80, 3000), (3, 4, 85, 3)])
def test_groups(spark, monkeypatch, seed, k, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = [(7 * i % 1009, t) for i, t in enumerate(family_texts(seed))]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id bigint, text string, family string, n int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, k, percent).collect()}
    assert found == expected_groups(rows, k, percent)


def test_repeated_missing_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (3, "A b c d e")], "doc_id int, text string")
    rows = {(r.doc_id, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert rows == {(1, 1), (None, None), (3, 1)}
    assert ngram_join.similar_documents(docs.where("false")).collect() == []


def test_common_passages_do_not_bring_documents_together(spark):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passages = [words(40) for _ in range(10)]
    texts = [" ".join([words(140), *rng.sample(passages, 4)]) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id bigint, text string")
    families = {r.node: r.family for r in ngram_join._families(docs, 5, 80).collect()}
    assert families[0] == families[200] == 0
    assert max(Counter(families.values()).values()) < 100
