"""Exact substring de-duplication: take out every byte of a string of ``length`` bytes that also starts elsewhere.

A string of 400 bytes starts at nearly every byte of a corpus, far too many to compare one by one. So suffixes are
sampled by content: each string is looked after by the 16-byte piece inside its first half that has the smallest
hash, which is the same piece wherever the string occurs. Then three questions, each put only where the one before
leaves doubt: does the text right of the piece occur again; for each group of 16 neighbouring strings, does what they
have in common occur again (if not, none of them does) or all that they cover (if so, all do); and, near the ends of
long matches, does the single string occur again. All answers are counts over 64-bit hashes of the text.

Texts are long and what is known about them is short, so both meet by a shuffle on a hash of the row at every size, and
each step's shuffled rows are freed once its result is stored.

Defined results: NULL is an empty text; repeated rows are copies of each other, as any equal texts are; each row is judged
by itself, also where doc_id is NULL or shared by different texts; matches never cross documents; an empty table gives an
empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.bpe import take_runs, text_slices
from viewlens.llm.hashing import mix, prefix_hashes, stretch_hashes
from viewlens.llm.tables import read, store_only

PIECE = 16
GROUP = 16
SLICE = 3 << 19


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = max(0, len(values) - width + 1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def sampled(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The sampled pieces: document, place, and the first and last string start that each looks after."""
    at = np.arange(max(0, len(data) - PIECE + 1))
    hashes = stretch_hashes(sums, at, at + PIECE)
    # The upper half decides; the place in the lower half makes the leftmost win a tie.
    best = _smallest((hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), length // 2)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts, docs = take_runs(offsets[:-1], counts), np.repeat(np.arange(len(counts)), counts)
    pieces = (best[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (pieces[1:] != pieces[:-1]) | (docs[1:] != docs[:-1]))[: len(pieces)])
    return docs[new], pieces[new], starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts


def _hashed(docs: DataFrame, rows: Callable, layout: str) -> DataFrame:
    """Runs ``rows(data, offsets, sums, lists)`` over slices of texts; it returns places of texts and columns."""
    names = ["row_id", *[part.split()[0] for part in layout.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1), SLICE):
                lists = batch.column(2)[first:end] if batch.num_columns > 2 else None
                places, *columns = rows(data, offsets, prefix_hashes(data), lists)
                ids = batch.column(0)[first:end].take(pa.array(places))
                values = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns]
                yield pa.RecordBatch.from_arrays([ids, *values], names)

    return docs.mapInArrow(run, f"row_id bigint, {layout}")


def _flat(lists: pa.Array, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The text of each entry of the lists of structs, where that text starts, and the entries' fields.

    The last field is a string start. Where two rows have the same hash, it can lie beyond the end of one of them.
    """
    texts = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    fields = [x.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists.flatten().flatten()]
    inside = offsets[texts] + fields[-1] + length <= offsets[texts + 1]
    return tuple(x[inside] for x in (texts, offsets[texts], *fields))


def _beside(docs: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """The texts with the set of all ``rows`` of theirs."""
    fields = F.struct(*[c for c in rows.columns if c != "row_id"])
    sets = rows.groupBy("row_id").agg(F.collect_set(fields).alias("entries"))
    return docs.join(sets.hint("merge"), "row_id", how)


def _again(key: str):
    return F.count("*").over(Window.partitionBy(key)) > 1


def repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Runs of string starts, ``first`` to ``last`` (bytes from 0), such that each such string starts elsewhere too.

    ``docs`` has a ``row_id`` and a ``text``.
    """
    half = length // 2

    def pieces(data, offsets, sums, _):
        places, at, first, last = sampled(data, offsets, sums, length)
        start = offsets[places]
        return places, stretch_hashes(sums, at, at + length - half + 1), at - start, first - start, last - start

    found = _hashed(docs, pieces, "key bigint, place bigint, first bigint, last bigint")
    found = store_only(found.withColumn("again", _again("key")).where("again").select(
        "row_id", *[F.col(c).cast("int") for c in ("place", "first", "last")]
    ), "repeat-pieces")

    def groups(data, offsets, sums, lists):
        places, start, piece, first, last = _flat(lists, offsets, length)
        low, high = (piece - last) // GROUP, (piece - first) // GROUP
        each = np.repeat(np.arange(len(places)), high - low + 1)
        group = take_runs(low, high - low + 1)
        places, start, piece = places[each], start[each], piece[each]
        top = piece - group * GROUP  # the last start of the group; its first is GROUP - 1 before
        begin = top - GROUP + 1
        shared = mix(stretch_hashes(sums, start + top, start + begin + length) + group.astype(np.uint64))
        from_, to = start + np.maximum(begin, 0), np.minimum(start + top + length, offsets[places + 1])
        # Two pieces of a text can look after parts of the same group. The group's number, and how far it is cut off at
        # either end of the text, keep such a place from being counted as a repeat of itself.
        own = (group * length + np.maximum(-begin, 0)) * 2 * length + start + top + length - to
        covered = mix(stretch_hashes(sums, from_, to) + own.astype(np.uint64))
        return places, shared, covered, np.maximum(begin, first[each]), np.minimum(top, last[each])

    rows = _hashed(_beside(docs, found), groups, "shared bigint, covered bigint, first bigint, last bigint")
    rows = store_only(rows, "repeat-groups").withColumn("all", _again("covered"))
    same = Window.partitionBy("shared")
    rows = rows.withColumns({"n": F.count("*").over(same), "doubt": F.max(~F.col("all")).over(same)}).where("n > 1")
    rows = store_only(rows.select("row_id", F.col("first").cast("int"), F.col("last").cast("int"), "all", "doubt"), "repeat-groups")

    def strings(data, offsets, sums, lists):
        places, start, first, last = _flat(lists, offsets, length)
        each, at = np.repeat(np.arange(len(places)), last - first + 1), take_runs(first, last - first + 1)
        begin = start[each] + at
        return places[each], stretch_hashes(sums, begin, begin + length), at

    open_rows = rows.where("doubt").select("row_id", "first", "last")
    single = _hashed(_beside(docs, open_rows), strings, "key bigint, first bigint")
    single = single.withColumn("again", _again("key")).where("again")
    single = single.select("row_id", F.col("first").cast("int"), F.col("first").cast("int").alias("last"))
    return rows.where("all").select("row_id", "first", "last").union(single)


def spans(firsts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, as maximal runs."""
    order = np.argsort(firsts, kind="stable")
    firsts, ends = firsts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, firsts[1:] > ends[:-1])
    return firsts[new], ends[np.append(new[1:], True)]


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document's size in bytes, its removed ``spans`` (start, end) and the bytes that are ``left``."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row_id", F.xxhash64("doc_id", "text"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row_id, entries in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                first, last = (x.to_numpy().astype(np.int64) for x in entries.values.flatten())
                rows += [(row_id, int(a), int(b)) for a, b in zip(*spans(first, last + length), strict=True)]
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row_id", "first", "end"])

    runs = repeated_strings(docs.select("row_id", "text"), length).groupBy("row_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    removed = store_only(runs.mapInArrow(merged, "row_id bigint, first bigint, end bigint"), "repeat-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, left = batch[at : at + 1000], []
                for text, entries in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist(), strict=True):
                    end, kept = 0, []
                    for x in sorted(entries or [], key=lambda x: x["first"]):
                        kept.append(text[end : x["first"]])
                        end = x["end"]
                    left.append(b"".join([*kept, text[end:]]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.compute.binary_length(part.column(1).cast(pa.binary())).cast(pa.int64()), part.column(2), pa.array(left, pa.binary())],
                    ["doc_id", "n_bytes", "spans", "left"],
                )

    entries = "array<struct<first:bigint,end:bigint>>"
    return _beside(docs, removed, "left").select("doc_id", "text", "entries").mapInArrow(cut, f"doc_id bigint, n_bytes bigint, spans {entries}, left binary")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is taken out of every document, and a digest of what is left."""
    rows = without_repeats(read(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("left")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("bigint").alias("n_spans"), F.sha2("left", 256).alias("kept_sha256"),
    )
