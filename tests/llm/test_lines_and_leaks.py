"""Line de-duplication and benchmark passages against plain comparisons of everything with everything."""

from __future__ import annotations

import random

import pytest

from viewlens.llm import close_lines, decontaminate, line_dedup


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng: random.Random, text: str, n: int) -> str:
    for _ in range(n if len(text) > n else 0):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "x", "y" + text[i]]) + text[i + 1 :]
    return text


def test_edit_distance():
    rng = random.Random(3)
    for _ in range(3000):
        a = "".join(rng.choices("ab", k=rng.randrange(12)))
        b = edited(rng, a, rng.randrange(5)) if a else "ab"
        for edits in (0, 1, 2, 3):
            assert line_dedup.within(a, b, edits) == (distance(a, b) <= edits), (a, b, edits)


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_left(spark, edits):
    rng = random.Random(edits)
    bases = ["".join(rng.choices("abcdé文字列  ", k=rng.randrange(5, 60))) for _ in range(25)]
    docs = [(i, "\n".join(edited(rng, rng.choice(bases), rng.randrange(5)) for _ in range(6)), "x") for i in range(40)]
    # A large group of near copies, which are not all similar to each other, and lines that share only their start.
    docs += [(100 + i, edited(rng, "абвгд" * 8, rng.randrange(5)), "x") for i in range(80)]
    docs += [(200 + i, "the same start of " + "".join(rng.choices("abcdefgh", k=12)), "x") for i in range(40)]
    docs += [(40, None, "x"), (41, "", "x"), (42, "\n\n", "x"), (5, docs[5][1], "again")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, line string").repartition(4)
    earlier, expected = [], {}
    for i, text, _ in sorted(docs[:-1]):
        left = []
        for line in (text or "").split("\n"):
            if len(line) < 20 or all(distance(line, x) > edits for x in earlier):
                left.append(line)
            if len(line) >= 20:
                earlier.append(line)
        expected[i] = None if text is None else "\n".join(left)
    rows = line_dedup.without_repeats(frame, edits).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r.left == expected[r.row.doc_id]


@pytest.mark.parametrize("edits", [1, 2])
def test_close_lines_of_large_groups(spark, edits):
    rng = random.Random(edits)
    words = "one line of which every copy has another word replaced".split()
    texts = {"".join(rng.choices("ab", k=rng.randrange(3, 11))) for _ in range(300)}  # many repeats of one or two letters
    for _ in range(250):
        copy = list(words)
        copy[rng.randrange(len(copy))] = "".join(rng.choices("abcd", k=rng.randrange(3, 6)))
        texts.add(edited(rng, " ".join(copy), rng.randrange(3)))
    texts = rng.sample(sorted(texts), len(texts))
    lines = spark.createDataFrame([(1000 - i, t, i) for i, t in enumerate(texts)], "line bigint, text string, first int")
    expected = {1000 - i for i, t in enumerate(texts) if any(line_dedup.within(t, x, edits) for x in texts[:i])}
    found = [r.line for r in close_lines.close_lines(lines, edits).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_few_pairs_are_compared_in_large_groups(spark, monkeypatch):
    rng = random.Random(4)
    texts = [f"the same long start of a line {''.join(rng.sample('abcdefgh', 8))} and the same long end" for _ in range(400)]
    compared, near = [], line_dedup._near
    monkeypatch.setattr(line_dedup, "COMPARED", 8)
    monkeypatch.setattr(line_dedup, "_near", lambda pairs, *rest: compared.append(pairs.count()) or near(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    left = {r.row.doc_id: r.left for r in line_dedup.without_repeats(docs).collect()}
    assert left == {i: "" if any(line_dedup.within(t, x, 2) for x in texts[:i]) else t for i, t in enumerate(texts)}
    assert sum(compared) <= 16 * 3 * len(texts)


def test_benchmark_passages(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    items = [[word() for _ in range(rng.randrange(14, 40))] for _ in range(20)]
    rows, leaked = [(900, None), (901, ""), (902, "a b c"), (None, " ".join(items[0])), (None, "clean")], {(None, 0)}
    for i in range(60):
        text = [word() for _ in range(rng.randrange(5, 200))]
        if i % 2:
            item = i % 20
            passage = list(items[item])
            passage[rng.randrange(len(passage))] = "REPLACED"
            at = rng.randrange(len(text))
            text[at:at] = [w.upper() + "," for w in passage]
            leaked.add((i, item))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, seed string")
    tests = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(50, None), (51, "a b c")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, tests).collect()} == leaked
    kept = {(r.doc_id, r.text) for r in decontaminate.keep_clean(docs, tests).collect()}
    assert kept == {r for r in rows if r[0] not in {i for i, _ in leaked}} | {(None, "clean")}
    assert decontaminate.leaks(docs.where("false"), tests).collect() == []
    assert decontaminate.leaks(docs, tests.where("false")).collect() == []


def test_passages_with_replaced_words_at_every_offset(spark):
    item = [f"word{i}" for i in range(48)]
    passages = [[w if i % 6 != 5 else "replaced" for i, w in enumerate(item)], item[20:30], item[7:18]]
    rows = [(10 * k + at, " ".join(["before"] * at + x + ["after"] * 20)) for k, x in enumerate(passages) for at in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert {r.doc_id for r in decontaminate.leaks(docs, tests).collect()} == {i for i, _ in rows}


def test_short_items_occur_whole(spark):
    items = ["one two three four five six seven", "red green blue black white", "a few common words", "ten " * 9 + "end"]
    texts = [
        "Before: one, two, three FOUR five six seven.", "one two three four other six seven", "red green blue black white",
        "red green blue black", "so a few common words here", "x " + "ten " * 12 + "end", "ten " * 9, None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.score, r.first_word) for r in decontaminate.leaks(docs, tests).collect()}
    assert found == {(0, 0, 7, 1), (2, 1, 5, 0), (5, 3, 10, 4)}


def test_no_rows(spark):
    assert line_dedup.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
