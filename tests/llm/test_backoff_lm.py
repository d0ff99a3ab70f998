"""Scores against plain counting, probabilities that sum to one, and a gain on texts that were held out."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from viewlens.llm import backoff_lm


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    follow = {w: rng.sample("the cat dog runs sleeps on a mat é".split(), 3) for w in "the cat dog runs sleeps on a mat é".split()}
    out = [(0, None), (1, ""), (2, " \n"), (3, "Only unseenword here")]
    for i in range(4, 300):
        words = [rng.choice(list(follow))]
        for _ in range(rng.randrange(1, 60)):
            words.append(rng.choice(follow[words[-1]]))
        out.append((i, " ".join(words).replace("the", "The")))
    return out


def test_base_score_and_gain(spark, tmp_path, rows):
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, words string").repartition(4).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = {r.doc_id: r for r in backoff_lm.document_scores(spark, str(tmp_path)).collect()}
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    gain = 0.0
    for i, text in rows:
        r, words = result[i], tokens(text)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(i), len(words), n)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        gain += (r.score - r.base_score) * r.held_out
    assert gain > 0.2 * sum(r.n_tokens for r in result.values() if r.held_out)


def plain_model(texts: list[list]):
    """The probability of a word after up to two others, from dictionaries of all runs seen twice or more."""
    single = Counter(w for t in texts for w in t)
    runs = Counter(x for t in texts for x in zip([None, *t], t))
    runs += Counter(x for t in texts for x in zip([None, *t], t, t[1:]))
    arcs = defaultdict(dict)
    for x, n in runs.items():
        if n >= 2:
            arcs[x[:-1]][x[-1]] = (n - 0.5) / (single[x[0]] if len(x) == 2 else runs[x[:-1]])
    everything = sum(single.values()) + 0.5 * (len(single) + 1)
    weights = {}

    def probability(history: tuple, word: str | None) -> float:
        if not history:
            return (single[word] + 0.5) / everything
        if word in arcs.get(history, {}):
            return arcs[history][word]
        if history not in weights:
            after = arcs.get(history, {})
            weights[history] = (1 - sum(after.values())) / (1 - sum(probability(history[1:], w) for w in after))
        return weights[history] * probability(history[1:], word)

    return single, runs, probability


def test_every_repeated_run_counts_in_a_large_corpus(spark, rows, monkeypatch):
    monkeypatch.setattr(backoff_lm, "BLOCK_BYTES", 20_000)
    rng = random.Random(5)
    rare = [(1000 + i, f"the rare{i % 40} pair{i % 40} follows{i % 40} here") for i in range(120)]
    common = [(2000 + i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200))) for i in range(300)]
    everything = rows + rare + common
    trained = lambda i: i % 3 != 0
    frame = spark.createDataFrame(everything, "doc_id bigint, text string").repartition(3)
    result = {r.doc_id: r.score for r in backoff_lm.score(frame, F.col("doc_id") % 3 != 0).collect()}
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    single, runs, probability = plain_model([tokens(t) for i, t in everything if trained(i)])
    for history in [(), (None,), *rng.sample(sorted((x[:-1] for x in runs), key=str), 50)]:
        assert sum(probability(history, w) for w in [*single, "unseen"]) == pytest.approx(1)
    assert len(result) == len(everything)
    for i, text in everything:
        words = [None, *tokens(text)]
        expected = sum(math.log10(probability(tuple(words[max(0, k - 2) : k]), words[k])) for k in range(1, len(words)))
        assert result[i] == pytest.approx(expected, rel=1e-6), text


def test_no_rows(spark):
    assert backoff_lm.score(spark.createDataFrame([], "doc_id bigint, text string"), F.lit(True)).collect() == []
