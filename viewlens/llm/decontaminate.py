"""Benchmark decontamination: find documents that hold passages of test items, even with some words replaced.

Spaced seeds are hashes of a window of words that leave some positions out, so a replaced word there does not hide
the window. Test items and documents give a seed for every window and mask, so where a passage starts in a document
makes no difference. Around each hit the words of document and item are
compared place by place: an equal word scores 1, a replaced one -2, and the best stretch must reach ``least_score``.
Items shorter than a window have one seed of all their words, and must occur whole.

Words are letters and digits in lower case, so punctuation and capitals do not matter. All is done with DataFrame
expressions; only documents with a hit are read a second time.

Defined results: NULL and empty texts have no passages; items of fewer than five words are not searched for, since clean
texts hold such phrases too; rows
that repeat a doc_id are judged together; rows without doc_id are compared as well, as one document without name;
an empty table on either side gives an empty result; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.tables import broadcast_if_small, read, store

MASKS = ("1110110101", "1101011011", "1011101101")
LEAST_WORDS = 5


def _words(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, name: str) -> DataFrame:
    """The seeds of the column ``words``: ``name``, the window's ``start`` and the ``seed``."""
    span = len(MASKS[0])
    rows = rows.select(name, "words").where(F.size("words") >= span)

    def window(i: Column) -> Column:
        taken = lambda mask: [F.get("words", i + k) for k, use in enumerate(mask) if use == "1"]
        seeds = [F.xxhash64(F.lit(n), *taken(mask)) for n, mask in enumerate(MASKS)]
        return F.struct(i.alias("start"), F.array(*seeds).alias("seeds"))

    starts = F.sequence(F.lit(0), F.size("words") - span, F.lit(1))
    windows = rows.select(name, F.explode(F.transform(starts, window)).alias("w"))
    return windows.select(name, "w.start", F.explode("w.seeds").alias("seed"))


def _whole_seeds(items: DataFrame) -> DataFrame:
    """One seed of all words for each item that is shorter than a window."""
    short = items.where(F.size("words").between(LEAST_WORDS, len(MASKS[0]) - 1))
    return short.select("item_id", F.lit(0).alias("start"), F.xxhash64("words").alias("seed"))


def _stretch_seeds(rows: DataFrame, name: str, length: int) -> DataFrame:
    """A seed for every stretch of ``length`` words."""
    starts = F.sequence(F.lit(0), F.size("words") - length, F.lit(1))
    stretch = lambda i: F.struct(i.alias("start"), F.xxhash64(F.slice("words", i + 1, length)).alias("seed"))
    return rows.where(F.size("words") >= length).select(name, F.explode(F.transform(starts, stretch)).alias("w")).select(name, "w.*")


def _best_stretch(equal: Column) -> Column:
    """The highest sum of a stretch in which True counts 1 and False -2."""
    step = lambda a, x: F.greatest(a["now"] + F.when(x, 1).otherwise(-2), F.lit(0))
    return F.aggregate(
        equal,
        F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")),
        lambda a, x: F.struct(step(a, x).alias("now"), F.greatest(a["best"], step(a, x)).alias("best")),
        lambda a: a["best"],
    )


def leaks(docs: DataFrame, benchmark: DataFrame, least_score: int = 10) -> DataFrame:
    """Documents (``doc_id``) and the test items (``item_id``) that they hold a passage of, with its ``score``, the
    number of ``equal_words`` and the document's word at which the item would start (``first_word``)."""
    items = store(benchmark.select("item_id", _words(F.col("text")).alias("words")), "leak-items")
    seeds = _seeds(items, "item_id").union(_whole_seeds(items))
    seeds = store(seeds.distinct(), "leak-seeds").withColumnRenamed("start", "item_start")
    texts = docs.select("doc_id", "text")
    words = texts.select("doc_id", _words(F.col("text")).alias("words"))
    found = _seeds(words, "doc_id")
    # At most five lengths are below that of a window.
    for row in items.select(F.size("words").alias("n")).where(F.col("n").between(LEAST_WORDS, len(MASKS[0]) - 1)).distinct().collect():
        found = found.union(_stretch_seeds(words, "doc_id", row.n))
    hits = found.join(broadcast_if_small(seeds), "seed")
    hits = hits.select("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("first_word")).distinct()
    hits = store(hits, "leak-hits").join(items.withColumnRenamed("words", "item_words"), "item_id")
    ids = store(hits.select("doc_id").distinct(), "leak-documents").withColumnRenamed("doc_id", "hit_id")
    again = texts.join(broadcast_if_small(ids), F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_semi")
    again = again.select(F.col("doc_id").alias("read_id"), _words(F.col("text")).alias("words"))
    pairs = hits.join(again, F.col("doc_id").eqNullSafe(F.col("read_id")))
    equal = F.transform(
        "item_words", lambda w, i: F.coalesce(F.get("words", F.col("first_word") + i) == w, F.lit(False))
    )
    scored = pairs.select("doc_id", "item_id", "first_word", equal.alias("equal"))
    needed = F.least(F.lit(least_score), F.size("equal"))
    scored = scored.select(
        "doc_id", "item_id", "first_word", needed.alias("needed"), _best_stretch(F.col("equal")).alias("score"),
        F.size(F.filter("equal", lambda x: x)).alias("equal_words"),
    )
    best = F.max(F.struct("score", "equal_words", "first_word")).alias("best")
    return scored.where(F.col("score") >= F.col("needed")).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.*"
    )


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a passage of the benchmark. Each is known by a hash of doc_id and text, so that one without
    doc_id is judged by itself."""
    row = F.xxhash64("doc_id", "text")
    found = leaks(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    found = store(found, "leak-dropped")
    return docs.join(broadcast_if_small(found), row == found["leaked"], "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against all items of the benchmark."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
