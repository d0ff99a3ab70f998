"""Line de-duplication: lines that repeat an earlier line, exactly or up to a few edits, are taken out of documents.

Of two lines within ``edits`` edits, cutting the shorter into edits + 1 segments leaves one segment whole. Every
distinct line is therefore entered under its own segments, and looks for the substrings of itself that could be a
segment of a line of its own or a slightly smaller length, at the few places where such a segment can lie. Lines that
meet under a key and have nearly the same letters are compared by a bit-parallel edit distance on a narrow band.

A line needs only one similar earlier line. So the lines under a key are first compared with the earliest one there, and
only those that stay open go on to the next few, and then to eight times as many. A large group of similar lines is settled
by its first members, without comparing every two of it. Lines that are open after some thousand comparisons share much of
their text with very many others without being similar. For one or two edits, ``close_lines`` searches such groups without
comparing pairs, so that the work for a line has a bound.

Order is by doc_id, then line number. A line goes if an equal or similar line comes first anywhere, whether or not
that one goes itself. Lines below ``least`` characters stay: they repeat for good reasons.

Defined results: a NULL text stays NULL; rows that repeat a doc_id with the same text are edited alike; documents
without doc_id come first; an empty table gives an empty result; other columns are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.close_lines import close_lines
from viewlens.llm.hashing import mix, prefix_hashes, stretch_hashes
from viewlens.llm.tables import broadcast_if_small, read, store

# Each line is compared with at least so many lines under a key before groups are searched as a whole, which takes some
# rows for every letter: for smaller groups, comparisons are less work.
COMPARED = 2000
LETTERS = 7
LETTER_BITS = (1 << (8 * LETTERS)) - 1


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and replacements at most turn ``a`` into ``b``.

    Bit d of ``reached[k]`` says that k edits lead to the diagonal d - edits of the present row.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    a, b = a[first:], b[first:]
    full = (1 << (2 * edits + 1)) - 1
    padded = "\0" * edits + b + "\0" * (2 * edits + 1)
    reached = [full & (((1 << (k + 1)) - 1) << edits) for k in range(edits + 1)]
    for i, c in enumerate(a):
        same = 0
        for d in range(2 * edits + 1):
            if padded[i + d] == c and 0 <= i + d - edits < len(b):
                same |= 1 << d
        new = [reached[0] & same]
        for k in range(1, edits + 1):
            new.append(full & (reached[k] & same | reached[k - 1] | reached[k - 1] >> 1 | new[k - 1] << 1))
        reached = new
        if not reached[edits]:
            return False
    return bool(reached[edits] >> (len(b) - len(a) + edits) & 1)


def _entries(lines: DataFrame, edits: int) -> DataFrame:
    """The keys of distinct lines: ``key``, ``line``, ``own`` (a segment, not a search) and ``letters``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            data = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            starts, sums = np.cumsum(sizes) - sizes, prefix_hashes(data)
            # Seven counters of one byte, by letter. Carries do no harm: only differences of such numbers are read.
            totals = np.append(np.uint64(0), np.cumsum(np.uint64(1) << (data % LETTERS * 8).astype(np.uint64), dtype=np.uint64))
            letters = ((totals[starts + sizes] - totals[starts]) & np.uint64(LETTER_BITS)).view(np.int64)

            def keys(length: np.ndarray, i: int, shift: int) -> pa.RecordBatch:
                first, end = i * length // (edits + 1), (i + 1) * length // (edits + 1)
                fits = (length > edits) & (first + shift >= 0) & (end + shift <= sizes)
                at = (starts + first + shift)[fits]
                found = stretch_hashes(sums, at, at + (end - first)[fits])
                key = mix(found + (length[fits] * (edits + 1) + i).astype(np.uint64))
                own = np.full(len(key), shift == 0 and length is sizes)
                return pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[fits]), pa.array(own), pa.array(letters[fits])],
                    ["key", "line", "own", "letters"],
                )

            for i in range(edits + 1):
                yield keys(sizes, i, 0)
                for less in range(edits + 1):
                    for shift in range(max(-i, less - edits + i), min(i, less + edits - i) + 1):
                        if less or shift:  # the line's own segments serve as searches among lines of its length
                            yield keys(sizes - less, i, shift)

    return lines.select("line", "text").mapInArrow(run, "key bigint, line bigint, own boolean, letters bigint")


def _letters_apart(a: str, b: str) -> Column:
    """By how many letters the counters differ: each difference, plus 128, is a byte of the numbers' difference."""
    middle = sum(128 << (8 * i) for i in range(LETTERS))
    apart = (F.col(a) - F.col(b) + F.lit(middle)).bitwiseAND(F.lit(LETTER_BITS))
    byte = lambda i: F.shiftright(apart, 8 * i).bitwiseAND(F.lit(255))
    return sum((F.abs(byte(i) - 128) for i in range(LETTERS)), F.lit(0))


def _lines(docs: DataFrame, least: int) -> DataFrame:
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "text"))
    return rows.where(F.length("text") >= least).withColumn("line", F.xxhash64("text"))


def _near(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """The lines of ``pairs`` (line, earlier) that are within ``edits`` of the earlier one, each once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within(x, y, edits) for x, y in zip(*(batch.column(i).to_pylist() for i in (1, 2)), strict=True)]
            yield batch.select([0]).filter(pa.array(near, pa.bool_()))

    other = texts.select(F.col("line").alias("earlier"), F.col("text").alias("earlier_text"))
    both = pairs.join(texts, "line").join(other, "earlier").select("line", "text", "earlier_text")
    return both.mapInArrow(run, "line bigint").distinct()


def similar_lines(lines: DataFrame, first: DataFrame, edits: int) -> DataFrame:
    """Distinct lines with an earlier one within ``edits`` edits. ``first`` has the place where each ``line`` first occurs."""
    same = Window.partitionBy("key")
    met = _entries(lines, edits).withColumns(
        {"least": F.min("line").over(same), "most": F.max("line").over(same), "owned": F.max("own").over(same)}
    )
    met = met.where("least < most AND owned").groupBy("key", "line").agg(F.max("own").alias("own"), F.max("letters").alias("letters"))
    met = store(met, "line-keys")
    rank = F.row_number().over(same.orderBy("first", "line"))
    met = store(met.join(first.select("line", "first"), "line").withColumn("rank", rank).drop("first"), "line-ranks")
    needed = store(met.select("line").distinct(), "line-texts")
    texts = store(lines.join(broadcast_if_small(needed), "line").select("line", "text").dropDuplicates(["line"]), "line-texts")

    settled = lines.sparkSession.createDataFrame([], "line bigint")
    low, high = 1, 1
    while True:
        later = met.where(F.col("rank") > low).join(settled, "line", "left_anti")
        if later.isEmpty():
            return settled
        if low > COMPARED and edits in (1, 2):
            crowded = met.join(later.select("key").distinct(), "key").select("line").distinct()
            crowded = store(crowded.join(texts, "line").join(first.select("line", "first"), "line"), "line-crowds")
            return store(settled.union(close_lines(crowded, edits)).distinct(), "line-settled")
        before = met.where(F.col("rank").between(low, high)).select(
            "key", F.col("line").alias("earlier"), F.col("own").alias("owned"), F.col("letters").alias("others"), F.col("rank").alias("place")
        )
        close = (F.col("own") | F.col("owned")) & (_letters_apart("letters", "others") <= 2 * edits)
        pairs = later.join(before, "key").where((F.col("rank") > F.col("place")) & close).select("line", "earlier").distinct()
        settled = store(settled.union(_near(pairs, texts, edits)), "line-settled")
        low, high = high + 1, 8 * (high + 1)


def repeated_lines(docs: DataFrame, edits: int = 2, least: int = 20) -> DataFrame:
    """Every line to take out: ``doc_id``, ``place`` (from 0) and ``line`` (the hash of its text)."""
    lines = _lines(docs, least)
    at = F.struct("doc_id", "place")
    first = store(lines.groupBy("line").agg(F.min(at).alias("first"), F.count("*").alias("n")), "line-firsts")
    later = similar_lines(lines, first, edits).withColumn("similar", F.lit(True))
    known = first.join(later, "line", "left").where("n > 1 OR similar").select("line", "first", "similar")
    known = broadcast_if_small(store(known, "line-repeats"))
    gone = F.col("similar").isNotNull() | ~at.eqNullSafe(F.col("first"))
    return lines.select("doc_id", "place", "line").join(known, "line").where(gone).select("doc_id", "place", "line")


def without_repeats(docs: DataFrame, edits: int = 2, least: int = 20) -> DataFrame:
    """The rows of ``docs`` (in ``row``) with the text that is left (``left``) and the number of lines taken out."""
    code = lambda place, line: F.shiftleft(place.cast("bigint"), 32) + line.bitwiseAND(F.lit(0xFFFFFFFF))
    taken = repeated_lines(docs, edits, least).select("doc_id", code(F.col("place"), F.col("line")).alias("code"))
    taken = taken.groupBy("doc_id").agg(F.collect_set("code").alias("taken"))
    taken = store(taken.withColumnRenamed("doc_id", "from_id"), "line-taken")
    rows = docs.select(F.struct("*").alias("row"), F.split("text", "\n", -1).alias("lines"))
    rows = rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("from_id")), "left")
    # A number for each place and its line, so that the rest is found by one pass over a hash table.
    codes = F.transform("lines", lambda x, i: code(i, F.xxhash64(x)))
    rows = rows.withColumn("stay", F.when(F.col("taken").isNotNull(), F.array_except(codes, "taken")))
    left = F.array_join(F.transform("stay", lambda c: F.get("lines", F.shiftright(c, 32).cast("int"))), "\n")
    return rows.select(
        "row",
        F.when(F.col("taken").isNull(), F.col("row.text")).otherwise(left).alias("left"),
        F.when(F.col("taken").isNull(), 0).otherwise(F.size("lines") - F.size("stay")).alias("n_removed"),
    )


def drop_repeated_lines(docs: DataFrame, edits: int = 2, least: int = 20) -> DataFrame:
    """The documents without repeated lines. Those that lose their last word go; the length column follows the text."""
    rows = without_repeats(docs, edits, least).where((F.col("n_removed") == 0) | F.col("left").rlike(r"[^ \t-\r]"))
    own = {"text": F.col("left"), "n_chars": F.length("left").cast("bigint")}
    return rows.select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines taken out, and the text that is left."""
    rows = without_repeats(read(spark, folder, "documents"))
    return rows.select("row.doc_id", F.col("n_removed").cast("bigint").alias("n_removed"), F.col("left").alias("text"))
