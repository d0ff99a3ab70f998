"""Quality rules: reject texts whose letters or common words are not distributed as their language's usually are.

Every document is described by two histograms: its characters by class, and its words over the most common words of
its language (the rest counted together). Both are compared by Jensen-Shannon distance with the same histograms over
all documents of that language. A histogram of few observations says little, so short documents are not judged by
it. How far a text without any common word is from its language depends on how much of the language these words make
up, so the words' distance is judged relative to that. Some plain rules come first: too few words, or too many words inside repeated passages.

Everything is a DataFrame expression within the document's row. Only the per-language references are aggregated.

Defined results: a NULL text counts as empty and fails the length rule; a NULL language is a language of its own;
repeated rows are judged alike, each on its own; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.tables import broadcast_if_small, read, store

SPACE = r"[ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
# Character classes after small Latin letters and white space; each takes what the ones before it left.
CLASSES = {"capitals": r"[A-Z]+", "digits": r"[0-9]+", "letters": r"\p{L}+", "stops": r"[.,;:!?'\"()-]+"}
WINDOW = 8


def _class_counts(text: Column, spaces: Column) -> list[Column]:
    rest = F.regexp_replace(text, r"[a-z \t-\r]+", "")
    counts = [F.length(text) - spaces - F.length(rest), spaces]
    for pattern in CLASSES.values():
        left = F.regexp_replace(rest, pattern, "")
        counts.append(F.length(rest) - F.length(left))
        rest = left
    return [*counts, F.length(rest)]


def language_references(docs: DataFrame, common_words: int = 20, tracked: int = 20_000) -> DataFrame:
    """Per language: its common words with their shares of all its words, and the shares of its character classes.

    The common words come from a frequent-items sketch of ``tracked`` counters, so memory does not grow with the
    vocabulary; a count is off by a few words in ``tracked`` at most.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce("lang", F.lit("")).alias("language"), text.alias("text"))
    words = rows.select("language", F.explode(F.split("text", SPACE)).alias("word")).where("word != ''")
    top = words.groupBy("language").agg(
        F.expr(f"approx_top_k(word, {common_words}, {tracked})").alias("top"), F.count("*").alias("n")
    )
    counts = _class_counts(F.col("text"), F.size(F.split("text", SPACE, -1)) - 1)
    classes = rows.select("language", F.array(*counts).alias("c")).groupBy("language").agg(
        F.array(*[F.sum(F.col("c")[i]) for i in range(len(counts))]).alias("class_counts")
    )
    return classes.join(top, "language", "left").select(
        "language",
        F.coalesce(F.transform("top", lambda x: x["item"]), F.array().cast("array<string>")).alias("common"),
        F.coalesce(F.transform("top", lambda x: x["count"]), F.array().cast("array<bigint>")).alias("common_counts"),
        F.coalesce("n", F.lit(0)).alias("language_words"),
        "class_counts",
    )


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x)


def js_distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (base 2, so from 0 to 1) of two count arrays of equal length; NULL if one is all 0."""
    a, b = _total(left), _total(right)
    pairs = F.zip_with(left, right, lambda x, y: F.struct((x / a).alias("p"), (y / b).alias("q")))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    total = F.aggregate(
        pairs, F.lit(0.0), lambda s, x: s + part(x["p"], x["q"]) + part(x["q"], x["p"])
    )
    return F.when((a > 0) & (b > 0), F.sqrt(F.greatest(total, F.lit(0.0)) / 2))


def _covered(starts: Column) -> Column:
    """Words covered by windows that start at these ascending positions."""
    none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n"))
    step = lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(WINDOW), x - a["last"])).alias("n"))
    return F.aggregate(starts, none, step, lambda a: a["n"])


def measure(docs: DataFrame) -> DataFrame:
    """Adds to every row, held whole in ``row``, the counts that the rules need."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t-\r]"))
    df = docs.select(
        F.struct("*").alias("row"), text.alias("text"), F.coalesce("lang", F.lit("")).alias("language"),
        F.split(text, SPACE, -1).alias("pieces"), lines.alias("lines"),
    )
    df = df.select(
        "row", "language", "text",
        F.array_remove("pieces", "").alias("words"),
        (F.size("pieces") - 1).alias("spaces"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )
    df = df.select(
        "row", "language", "words", "n_dup_lines",
        F.size("words").cast("bigint").alias("n_words"),
        (F.length("text") - F.col("spaces")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.array(*_class_counts(F.col("text"), F.col("spaces"))).cast("array<bigint>").alias("class_histogram"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = F.when(
        F.size("hashes") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("hashes") - WINDOW),
            lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("windows", windows).drop("hashes")
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    df = df.withColumn("ordered", ordered).drop("windows")
    again = F.filter(
        "ordered",
        lambda x, i: ((i > 0) & (F.get("ordered", i - 1)["h"] == x["h"]))
        | F.coalesce(F.get("ordered", i + 1)["h"] == x["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(again, lambda x: x["i"]))
    repeated = F.when(F.col("ordered").isNull(), F.lit(0)).otherwise(_covered(starts))
    return df.withColumn("n_repeat_words", repeated.cast("bigint")).drop("ordered")


def judge(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_class_chars: int = 200,
    max_class_distance: float = 0.35,
    min_histogram_words: int = 100,
    max_word_distance: float = 0.6,
) -> DataFrame:
    """Every row (in ``row``) with its counts, its two distances and the verdicts ``base_failed`` and ``kept``.

    ``max_word_distance`` is a share of the distance that a text without common words has. What chance alone adds to the
    square of the distance, about one part in 8 ln 2 words for each common word, is allowed on top.
    """
    expected = F.concat("common_counts", F.array(F.col("language_words") - _total(F.col("common_counts"))))
    without = F.concat(F.transform("common_counts", lambda x: F.lit(0).cast("bigint")), F.array(F.lit(1).cast("bigint")))
    references = language_references(docs).withColumn("expected", expected)
    references = references.withColumn("bare_distance", js_distance(without, F.col("expected")))
    references = broadcast_if_small(store(references, "quality-references"), 10_000)
    df = measure(docs).join(references, "language", "left")
    places = F.transform("words", lambda w: F.array_position("common", w))
    df = df.withColumn("places", F.array_remove(places, 0)).drop("words")
    inside = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("common"), F.lit(1))),
        lambda k: (F.size("places") - F.size(F.array_remove("places", k))).cast("bigint"),
    )
    df = df.withColumn("word_histogram", F.concat(inside, F.array(F.col("n_words") - F.size("places"))))
    df = df.withColumn("class_distance", js_distance(F.col("class_histogram"), F.col("class_counts"))).withColumn(
        "word_distance", F.when(F.size("common") > 0, js_distance(F.col("word_histogram"), F.col("expected")))
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    odd_classes = (F.col("word_chars") >= min_class_chars) & (F.col("class_distance") > max_class_distance)
    limit = F.pow(max_word_distance * F.col("bare_distance"), 2) + F.size("common") / (8 * math.log(2) * F.col("n_words"))
    odd_words = (F.col("n_words") >= min_histogram_words) & (F.pow("word_distance", F.lit(2)) > limit)
    odd = F.coalesce(odd_classes, F.lit(False)) | F.coalesce(odd_words, F.lit(False))
    return df.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~odd).alias("kept"), "class_distance", "word_distance",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    The verdicts are stored first: a filter on them would otherwise be merged into the long expressions behind them.
    Rows are known by a hash of what they are judged by.
    """
    row = lambda prefix="": F.xxhash64(*[F.col(f"{prefix}{c}") for c in ("doc_id", "lang", "text")])
    verdicts = store(judge(docs.select("doc_id", "lang", "text")).select(row("row.").alias("judged"), "kept"), "quality")
    failed = store(verdicts.where("NOT kept").select("judged").distinct(), "quality")
    return docs.join(broadcast_if_small(failed), row() == failed["judged"], "left_anti").select(docs.columns)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts, distances and verdict."""
    judged = judge(read(spark, folder, "documents").select("doc_id", "text", "lang"))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])
