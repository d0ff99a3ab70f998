"""Lines that one or two edits turn into an earlier line, found without comparing pairs of lines.

Two lines part where their common start ends, and once more where their common end begins. With two edits at most, one
is made at each of these places, and all between them is equal.

The starts of all lines form a tree. At each fork, most lines go on with its main letter. A line that takes another one
is changed there: the letter is taken out, the main letter put in, or in place of it, or any letter allowed. Of two lines
that part, at least one does so, and every time at most half of the lines at the fork go with it, so a line is changed at
few places, however many lines there are. The same is done from the ends. Lines within two edits then have an equal form,
and for each form only the earliest line is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.hashing import prefix_hashes, stretch_hashes
from viewlens.llm.tables import broadcast_if_small, store

SLICE_LETTERS = 500_000
# Any letter, at the first or at the last edit. Texts can't hold these code points.
ANY_FIRST, ANY_LAST = "\ud800", "\ud801"
# Which edits a form has used up. Two lines with an equal form are similar if none is used by both.
FIRST, LAST = 1, 2


def _starts(lines: DataFrame, backwards: bool, by_line: bool) -> DataFrame:
    """Every start (``node``) of every line with the letter after it (``next``, 0 at the end), or how many lines have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            ends = np.cumsum([len(t) + 1 for t in texts])
            first = 0
            while first < len(texts):
                limit = SLICE_LETTERS + (ends[first - 1] if first else 0)
                end = max(first + 1, int(np.searchsorted(ends, limit, "right")))
                part = [t[::-1] if backwards else t for t in texts[first:end]]
                data = np.frombuffer("".join(t + "\0" for t in part).encode("utf-32-le"), np.uint32)
                sizes = np.fromiter((len(t) + 1 for t in part), np.int64, len(part))
                begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = np.arange(len(data))
                nodes = stretch_hashes(prefix_hashes(data), begins, at).view(np.int64)
                columns = {"node": nodes, "next": data.astype(np.int32)}
                if by_line:
                    columns |= {"line": np.repeat(ids[first:end], sizes), "place": (at - begins).astype(np.int32)}
                else:
                    order = np.lexsort((data, nodes))
                    nodes, letters = nodes[order], data[order]
                    new = np.flatnonzero(np.append(True, (nodes[1:] != nodes[:-1]) | (letters[1:] != letters[:-1])))
                    columns = {"node": nodes[new], "next": letters[new].astype(np.int32), "n": np.diff(np.append(new, len(nodes)))}
                yield pa.RecordBatch.from_pydict(columns)
                first = end

    return lines.select("line", "text").mapInArrow(run, "node bigint, next int, " + ("line bigint, place int" if by_line else "n bigint"))


def _turns(lines: DataFrame, backwards: bool) -> DataFrame:
    """For each ``line``, where it does not take the main letter of a fork, and that letter."""
    ways = _starts(lines, backwards, False).groupBy("node", "next").agg(F.sum("n").alias("n"))
    forks = ways.groupBy("node").agg(F.max(F.struct("n", "next")).getField("next").alias("main"), F.count("*").alias("ways"))
    forks = broadcast_if_small(store(forks.where("ways > 1").select("node", "main"), "line-forks"))
    turns = _starts(lines, backwards, True).join(forks, "node").where("next != main")
    return turns.groupBy("line").agg(F.collect_list(F.struct("place", "main")).alias("last" if backwards else "first"))


def forms(text: str, first: list[tuple[int, str]], last: list[tuple[int, str]], edits: int) -> Iterator[tuple[str, int]]:
    """``text`` and its changed forms, each with the edits that it has used up. ``last`` counts places from the end."""
    size = len(text)
    heads, tails = [(0, "", 0)], [(size, "", 0)]
    for place, main in first:
        start = text[:place]
        if main:
            heads.append((place, start + main, FIRST))
        if place < size:
            heads += [(place + 1, start, FIRST), (place + 1, start + ANY_FIRST, 0)]
            if main:
                heads.append((place + 1, start + main, FIRST))
        if edits == 2:  # two letters at one place, where the common start and the common end overlap
            if place + 2 <= size:
                yield start + text[place + 2 :], FIRST | LAST
            if main and place:
                yield start + main + text[place - 1 :], FIRST | LAST
    for place, main in last if edits == 2 else []:
        at = size - place
        end = text[at:]
        if main:
            tails.append((at, main + end, LAST))
        if at:
            tails += [(at - 1, end, LAST), (at - 1, ANY_LAST + end, 0)]
            if main:
                tails.append((at - 1, main + end, LAST))
    for begin, head, used in heads:
        for end, tail, also in tails:
            if begin <= end:
                yield head + text[begin:end] + tail, used | also


def close_lines(lines: DataFrame, edits: int) -> DataFrame:
    """The ``line`` of those distinct ``lines`` (line, text, first) that ``edits`` (1 or 2) turn into one with a smaller ``first``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = [[(x["place"], chr(x["main"]) if x["main"] else "") for x in row[k] or []] for k in ("first", "last")]
                found = set(forms(row["text"], *places, edits))
                keys = [int.from_bytes(blake2b(f.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True) for f, _ in found]
                yield pa.RecordBatch.from_pydict(
                    {"form": pa.array(keys, pa.int64()), "used": pa.array([u for _, u in found], pa.int32()), "line": pa.array([row["line"]] * len(keys), pa.int64())}
                )

    turns = lines.select("line", "text").join(_turns(lines, False), "line", "left").join(_turns(lines, True), "line", "left")
    found = turns.select("line", "text", "first", "last").mapInArrow(run, "form bigint, used int, line bigint")
    found = store(found.join(lines.select("line", F.struct("first", "line").alias("at")), "line"), "line-forms")
    earliest = [F.min(F.when(F.col("used") == used, F.col("at"))).alias(f"at{used}") for used in range(4)]
    met = found.groupBy("form").agg(*earliest, (F.min("line") < F.max("line")).alias("shared")).where("shared")
    met = broadcast_if_small(store(met, "line-earliest"))
    earlier = F.lit(False)
    for used in range(4):
        for other in range(4):
            if not used & other:
                earlier |= (F.col("used") == used) & F.coalesce(F.col(f"at{other}") < F.col("at"), F.lit(False))
    return found.join(met, "form").where(earlier).select("line").distinct()
