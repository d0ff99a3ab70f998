"""Quality counts against plain counting, and verdicts on good and odd texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from viewlens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.5 else "".join(rng.choices("abcdefé", k=6))
    good = [" ".join(word() for _ in range(rng.randrange(30, 200))) + ".\n" for _ in range(80)]
    odd = [None, "", "few words", " \t\n", "x <|> #*$%& y\nx\nx\n \n\n", good[0] * 3, "one two three four five six seven eight " * 5]
    shout = " ".join(rng.choice("ABCDEFG") * 6 + "!!" + str(i) for i in range(150))
    rows = [(i, t, "en" if i % 5 else None, 1) for i, t in enumerate(good + odd + [shout, good[3]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words int")
    result = {r.row.doc_id: r for r in quality.judge(docs).collect()}
    assert len(result) == len(rows)
    for i, text, *_ in rows:
        r, text = result[i], text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text[:50]
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert r.kept == (i < len(good) or i == len(rows) - 1)
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {i for i, r in result.items() if r.kept}


def test_common_words_of_another_language_or_none(spark):
    """Common words make up a fifth of these two made-up languages, which use the same letters."""
    rng = random.Random(6)
    common = {x: ["".join(rng.choices("abcdefgh", k=3)) for _ in range(20)] for x in ("one", "two")}
    rare = lambda: "".join(rng.choices("abcdefgh", k=7))
    text = lambda words, n: " ".join(rng.choice(words) if words and rng.random() < 0.21 else rare() for _ in range(n))
    rows = [(lang, text(common[lang], rng.randrange(100, 400)), True) for lang in common for _ in range(150)]
    rows += [("one", text(common["two"], 300), False), ("two", text(common["one"], 120), False)]
    rows += [(lang, text([], n), False) for lang in common for n in (100, 150, 400)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, lang string, text string, clean boolean")
    for r in quality.judge(docs).collect():
        assert r.kept == r.row.clean, (r.row.lang, r.n_words, r.word_distance)


def test_no_rows(spark):
    assert quality.keep_good(spark.createDataFrame([], "doc_id int, text string, lang string")).collect() == []
