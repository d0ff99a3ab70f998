"""Passages that repeat across documents: take out every word of a run of ``length`` words that an earlier document holds.

Documents are recompressed in rounds. Each round gives a run of equal symbols one name, then each pair of a left and a
right symbol one name, where the name itself decides its side. Names follow from what they stand for, so equal strings
get equal names in every task, but for a few symbols at their edges that depend on what lies around them. Each symbol
therefore keeps the stretch of words that settles it. Spark counts the documents of each name. If a window of ``length``
words settles a symbol that no other document has, no other document has the window. What is left, mostly long
repeats, is verified by comparing the windows themselves, for which Spark finds the smallest doc_id.

Texts travel in blocks, each of which asks about its distinct names and windows once, so that a passage in a third of
all documents costs no task more than others do.

Defined results: NULL and empty texts have no words; a document without doc_id comes after all others and is no earlier
one for any; rows that share a doc_id are not earlier than each other; an empty table gives an empty result; other
columns are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.bpe import text_slices
from viewlens.llm.hashing import BASE, mix, prefix_hashes, run_hashes, stretch_hashes, word_bounds
from viewlens.llm.packing import Groups, pack, pack_keys, ranges, record_batch, unpack, unpack_keys
from viewlens.llm.tables import read, store

BLOCK_BYTES = 4 << 20
RANGE_WORDS = 1 << 20
LAST_ID = np.iinfo(np.int64).max
OUTSIDE = 1 << 40
LAYOUT = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("n_words", pa.int64()),
     ("texts", pa.binary())]
)
QUESTION = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("least", pa.binary()), ("most", pa.binary())])
ANSWER = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("first", pa.binary())])
LEFT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("left", pa.string())])


def _ddl(layout: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary", pa.string(): "string", pa.list_(pa.int64()): "array<bigint>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in layout)


def _blocks(docs: DataFrame) -> DataFrame:
    """The texts in blocks of about ``BLOCK_BYTES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, parts, words = [], [], [], 0

        def row() -> pa.RecordBatch:
            texts = zstandard.ZstdCompressor(level=3).compress(b"".join(parts))
            values = [uuid.uuid4().int >> 66, ids, np.append(0, np.cumsum(sizes)), words, texts]
            return record_batch(dict(zip(LAYOUT.names, ([v] for v in values), strict=True)), LAYOUT)

        for found in batches:
            for first, end, data, offsets in text_slices(found.column(1), BLOCK_BYTES):
                ids += found.column(0)[first:end].to_pylist()
                sizes += np.diff(offsets).tolist()
                parts.append(data.tobytes())
                words += len(word_bounds(data, offsets)[0])
                if sum(map(len, parts)) >= BLOCK_BYTES:
                    yield row()
                    ids, sizes, parts, words = [], [], [], 0
        if ids:
            yield row()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc_id"), "text")
    return rows.mapInArrow(run, _ddl(LAYOUT))


class Block:
    """A block's texts and words, with the place of each word's document in the block."""

    def __init__(self, row: dict):
        self.ids = np.array(row["doc_ids"], np.int64)
        self.offsets = np.array(row["offsets"], np.int64)
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["texts"]), np.uint8)
        self.starts, self.ends = word_bounds(self.data, self.offsets)
        self.words = stretch_hashes(prefix_hashes(self.data), self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.docs = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words, and whether they lie in one document."""
        hashes = run_hashes(self.words, length)
        return hashes, self.docs[: len(hashes)] == self.docs[length - 1 :][: len(hashes)]


def recompressed(names: np.ndarray, left: np.ndarray, right: np.ndarray, docs: np.ndarray, turn: int) -> tuple[np.ndarray, ...]:
    """One round: the new symbols' names, the words ``left`` to ``right`` that settle each, their documents, and which
    ones are new. A symbol at the edge of a text is never settled, since other texts may go on there."""
    joined = np.zeros(len(names) + 1, bool)
    joined[1:-1] = docs[1:] == docs[:-1]
    equal = np.zeros(len(names), bool)
    equal[1:] = joined[1:-1] & (names[1:] == names[:-1])
    at = np.flatnonzero(~equal)
    end = np.append(at[1:], len(names))
    size = end - at
    run = mix(names[at] * np.uint64(BASE) + size.astype(np.uint64))
    left = np.where(joined[at], left[at - 1], -OUTSIDE)
    right = np.where(joined[end], np.append(right, 0)[end], OUTSIDE)
    names, docs = np.where(size > 1, run, names[at]), docs[at]

    opens = mix(names + np.uint64(turn)) & np.uint64(1) == 0
    joined = np.zeros(len(names) + 1, bool)
    joined[1:-1] = docs[1:] == docs[:-1]
    after = np.append(np.arange(1, len(names)), 0)
    pair = joined[1:] & opens & ~opens[after]
    second = np.append(False, pair[:-1])
    # Whether a symbol stays alone depends on the one that it could have joined.
    left = np.where(opens, left, np.where(joined[:-1], np.roll(left, 1), -OUTSIDE))
    right = np.where(pair | opens, np.where(joined[1:], right[after], OUTSIDE), right)
    names = np.where(pair, mix(names * np.uint64(BASE) + mix(names[after])), names)
    return tuple(x[~second] for x in (names, left, right, docs, pair | (size > 1)))


def symbols(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """All rounds' new symbols that ``length`` words can settle: names, the words that settle them, and documents."""
    at = np.arange(len(block.words))
    state, found, turn = (block.words, at, at + 1, block.docs), [], 0
    while len(state[0]):
        *state, new = recompressed(*state, turn)
        turn += 1
        short = state[2] - state[1] <= length
        if not short.any():
            break
        found.append([x[new & short] for x in state])
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (block.words[:0], at[:0], at[:0], at[:0])


def _questions(block: int, keys: np.ndarray, ids: np.ndarray, parts: int) -> pa.RecordBatch:
    """The distinct keys with the smallest and largest of the ``ids`` beside them, by ranges of keys."""
    groups = Groups(keys)
    least, most = groups.reduce(np.minimum, ids), groups.reduce(np.maximum, ids)
    rows = [
        (block, part, pack_keys(groups.distinct[a:b]), pack(least[a:b]), pack(most[a:b] - least[a:b]))
        for part, a, b in ranges(groups.distinct, parts)
    ]
    return record_batch(dict(zip(QUESTION.names, zip(*rows) if rows else [[]] * 5)), QUESTION)


def _opened(rows: list[dict]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, Groups]:
    keys = [unpack_keys(x["keys"]) for x in rows]
    least = np.concatenate([unpack(x["least"]) for x in rows])
    return keys, least, least + np.concatenate([unpack(x["most"]) for x in rows]), Groups(np.concatenate(keys))


def _answers(questions: DataFrame, single: bool) -> DataFrame:
    """For each block and range, the keys of only one document (``single``), or those that a document with a smaller
    doc_id than some of the block's holds, with the ``first`` such doc_id."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys, least, most, groups = _opened(rows)
        first = groups.reduce(np.minimum, least)[groups.slots]
        if single:
            chosen = ((groups.counts == 1)[groups.slots]) & (least == most)
        else:
            chosen = first < most
        bounds = np.append(0, np.cumsum([len(k) for k in keys]))
        out = []
        for x, k, a, b in zip(rows, keys, bounds, bounds[1:]):
            if chosen[a:b].any():
                told = b"" if single else pack(first[a:b][chosen[a:b]])
                out.append((x["block"], x["part"], pack_keys(k[chosen[a:b]]), told))
        return pa.Table.from_batches([record_batch(dict(zip(ANSWER.names, zip(*out) if out else [[]] * 4)), ANSWER)])

    return questions.groupBy("part").applyInArrow(run, _ddl(ANSWER))


def _told(answers: pa.Table) -> tuple[np.ndarray, list[dict]]:
    rows = sorted(answers.to_pylist(), key=lambda x: x["part"])
    return np.concatenate([np.zeros(0, np.uint64), *[unpack_keys(x["keys"]) for x in rows]]), rows


def _places(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's place in the sorted ``among``, and whether it is there."""
    at = np.minimum(np.searchsorted(among, keys), max(0, len(among) - 1))
    return at, among[at] == keys if len(among) else np.zeros(len(keys), bool)


def _names(blocks: DataFrame, length: int, parts: int) -> DataFrame:
    """Each block's questions about the names of its symbols; the places of documents stand for their doc_ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            for i in range(len(found)):
                row = found.slice(i, 1).to_pylist()[0]
                names, _, _, docs = symbols(Block(row), length)
                yield _questions(row["block"], names, docs, parts)

    return blocks.mapInArrow(run, _ddl(QUESTION))


def _windows(blocks: DataFrame, single: DataFrame, length: int, parts: int) -> DataFrame:
    """Each block's questions about the windows that settle no symbol of a single document."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        block = Block(row)
        names, left, right, _ = symbols(block, length)
        alone = _places(names, _told(answers)[0])[1]
        hashes, whole = block.windows(length)
        change = np.bincount(np.maximum(right[alone] - length, 0), minlength=len(block.words) + 2)
        change = change - np.bincount(left[alone] + 1, minlength=len(block.words) + 2)
        asked = whole & (np.cumsum(change)[: len(hashes)] == 0)
        ids = block.ids[block.docs[: len(hashes)][asked]]
        return pa.Table.from_batches([_questions(row["block"], hashes[asked], ids, parts)])

    return blocks.groupBy("block").cogroup(single.groupBy("block")).applyInArrow(run, _ddl(QUESTION))


def _left(blocks: DataFrame, repeats: DataFrame, length: int) -> DataFrame:
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table.to_pylist()[0])
        known, rows = _told(answers)
        first = np.concatenate([np.zeros(1, np.int64)[:0], *[unpack(x["first"]) for x in rows]])
        hashes, whole = block.windows(length)
        at, found = _places(hashes, known)
        found &= whole
        found[found] = first[at[found]] < block.ids[block.docs[: len(hashes)][found]]
        covers = np.append(0, np.cumsum(found))
        last = np.arange(len(block.words)) + 1
        stay = covers[np.minimum(last, len(found))] == covers[np.clip(last - length, 0, len(found))]
        # What is kept: the bytes of the words that stay, and one space after each but a document's last.
        kept = np.flatnonzero(stay)
        spaced = kept[:-1][block.docs[kept[1:]] == block.docs[kept[:-1]]]
        change = np.zeros(len(block.data) + 1, np.int8)
        change[block.starts[kept]] = 1
        change[block.ends[kept]] -= 1
        taken = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        text = block.data.copy()
        taken[block.ends[spaced]], text[block.ends[spaced]] = True, 32
        offsets = np.append(0, np.cumsum(taken))[block.offsets]
        left = pa.LargeStringArray.from_buffers(len(block.ids), pa.py_buffer(offsets), pa.py_buffer(text[taken]))
        stays = np.append(0, np.cumsum(stay))[block.bounds]
        n_words = np.diff(block.bounds)
        ids = pa.array(block.ids, mask=block.ids == LAST_ID)
        columns = [ids, pa.array(n_words), pa.array(n_words - np.diff(stays)), left.cast(pa.string())]
        return pa.Table.from_arrays(columns, schema=LEFT)

    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(run, _ddl(LEFT))


def without_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Each document's ``n_words``, how many of them are taken out (``n_removed``), and the words that are ``left``,
    with one space between them."""
    blocks = store(_blocks(docs), "passage-blocks")
    parts = int(8 + (blocks.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS)
    single = store(_answers(_names(blocks, length, parts), single=True), "passage-names")
    repeats = store(_answers(_windows(blocks, single, length, parts), single=False), "passage-windows")
    return _left(blocks, repeats, length)


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are taken out, and a digest of those that are left."""
    rows = without_repeats(read(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("left", 256).alias("kept_sha256"))
