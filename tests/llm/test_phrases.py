"""Collocations against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from viewlens.llm import phrases
from viewlens.llm.hashing import mix

SCHEMA = "doc_id bigint, text string, lang string, phrase string"


def plain(rows, least, longest=5):
    """All collocations by counting every phrase of every piece."""
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            counts.update((lang, words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = Counter()
    for (lang, words), a in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                key = (lang, words[i : i + k])
                inside[key] = max(inside[key], a)
    found = []
    for (lang, words), a in often.items():
        if inside[lang, words] < a:
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((1000 * a * totals[lang] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            found.append((lang, " ".join(words), a, l, r, totals[lang], score))
    return sorted(found)


@pytest.mark.parametrize(("seed", "vocabulary", "least"), [(1, 6, 5), (2, 60, 4), (3, 2, 20)])
def test_equals_plain_counting(spark, monkeypatch, seed, vocabulary, least):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 1000)
    monkeypatch.setattr(phrases, "RANGE_TOKENS", 500)
    rng = random.Random(seed)
    words = [rng.choice(["W", "w", "é", "Ä"]) + str(i % 40) for i in range(vocabulary)]
    fixed = [" ".join(rng.choices(words, k=rng.randrange(2, 8))) for _ in range(8)]
    rows = []
    for i in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randrange(40))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "...", "  "]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", "en", "de", None]), "x"))
    rows += [(None, None, "en", "x"), (200, "", "fr", "x"), (201, "...,,", None, "x"), rows[0], rows[1]]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least)
    want = plain(rows, least)
    assert len(want) > 5
    assert sorted(map(tuple, found.collect())) == want


def test_filters_keep_every_entry():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 64, 5000, np.uint64)
    assert (phrases.restore(mix(values)) == values).all()
    for n in (1, 2, 700):
        keys = np.unique(values[:n] >> np.uint64(3) | np.uint64(5 << 61))
        counts = rng.integers(1, 1 << 40, len(keys))
        back = phrases.emptied(5, 3, *phrases.filled(keys, counts, 3))
        assert (back[0] == keys).all() and (back[1] == counts).all()


def test_no_rows_and_no_frequent_words(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, "some rare words", "en", "x")], SCHEMA)).collect() == []


def test_top_phrases_of_stored_documents(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    want = {}
    for row in sorted(plain(table.collect(), 100), key=lambda r: (r[0], -r[6], -r[2], r[1].encode())):
        want.setdefault(row[0], []).append(row)
    got = phrases.top_collocations(spark, small_dir).orderBy("lang", "rank").collect()
    expected = [(lang, i, *row[1:]) for lang, rows in want.items() for i, row in enumerate(rows[:2000], 1)]
    assert [tuple(r) for r in got] == expected
