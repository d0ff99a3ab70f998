"""Collocations: phrases whose words keep company more often than their parts would by chance.

Phrases grow word by word. Every word that is frequent enough gets a number. A longer phrase is packed into one 64-bit
number, from the numbers of the phrases without its last and without its first word, so only phrases of frequent phrases
are ever counted. An invertible permutation spreads the packed numbers evenly. Each block of texts keeps its counts in a
quotient filter: the upper bits say where an entry lies, the rest is kept in full, so nothing is lost and nothing is
counted twice. Filters of all blocks are merged in sorted order, one range of entries in each task, and the frequent
phrases get numbers of their own for the next round.

Defined results: A to Z count as a to z; NULL and empty texts have no words; a NULL language is ``und``; repeated rows
count each; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.bpe import text_slices
from viewlens.llm.hashing import LOWER, mix, prefix_hashes, stretch_hashes
from viewlens.llm.packing import Groups, pack, record_batch, unpack
from viewlens.llm.tables import read, store
from viewlens.operators.measures import top_per_group

BLOCK_BYTES = 8 << 20
SLICE_BYTES = 2 << 20
RANGE_TOKENS = 1 << 20
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
SPACES = np.isin(np.arange(256), [9, 32])
WORDS = "array<struct<lang:string,word:string,n:bigint>>"
FOUND = "array<struct<head:bigint,tail:bigint,id:bigint,n:bigint>>"
FILTER = pa.schema(
    [("block", pa.int64()), ("part", pa.int32()), ("width", pa.int32()), ("runs", pa.binary()), ("remainders", pa.binary()),
     ("counts", pa.binary())]
)
FILTER_FIELDS = "block bigint, part int, width int, runs binary, remainders binary, counts binary"


def restore(x: np.ndarray) -> np.ndarray:
    """Undoes ``mix``, which shifts by more than half the bits and multiplies by odd numbers."""
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(pow(factor, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def filled(keys: np.ndarray, counts: np.ndarray, bits: int) -> tuple[int, bytes, bytes, bytes]:
    """A counting quotient filter of sorted keys that agree in their first ``bits`` bits.

    The next bits are the quotient, about as many values as there are keys. Stored are the number of keys of each
    quotient, the ``width`` remaining bits of every key, and the counts.
    """
    width = 64 - bits - max(0, len(keys).bit_length() - 1)
    quotients = (keys >> np.uint64(width)).astype(np.int64) & ((1 << (64 - bits - width)) - 1)
    runs = np.bincount(quotients, minlength=1 << (64 - bits - width))
    return width, pack(runs), pack(keys & np.uint64((1 << width) - 1)), pack(counts)


def emptied(part: int, bits: int, width: int, runs: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and their counts of a filter of the ``part``-th range."""
    size = unpack(runs)
    upper = np.repeat(np.arange(len(size)), size).astype(np.uint64) | np.uint64(part << (64 - bits - width))
    return upper << np.uint64(width) | unpack(remainders, np.uint64), unpack(counts)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in order, the document of each, and which ones begin a piece."""
    data = LOWER[data]
    broken = BREAKS[data]
    solid = ~(broken | SPACES[data])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    starts = np.flatnonzero(begins)
    bounds = np.append(np.append(0, np.cumsum(solid))[starts], solid.sum())
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[solid]))
    docs = np.searchsorted(offsets, starts, "right") - 1
    pieces = np.cumsum(broken)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (pieces[1:] != pieces[:-1]) | (docs[1:] != docs[:-1])
    return words, docs, new


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts: their distinct ``words`` with counts, and the texts as places of words from 1, 0 between pieces."""
    layout = pa.schema(
        [("block", pa.int64()), ("n_tokens", pa.int64()), ("codes", pa.binary()),
         ("words", pa.list_(pa.struct([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])))]
    )

    def row(words: list[pa.Array], codes: list[np.ndarray], places: dict[str, int]) -> pa.RecordBatch:
        table = pa.concat_arrays(words).dictionary_encode()
        n = len(places)
        # A word of each language is a word of its own.
        shift = np.cumsum([0, *map(len, words)])
        own = np.concatenate([np.where(c >= 0, table.indices.to_numpy()[s + c // n] * n + c % n, -1) for s, c in zip(shift, codes)])
        groups = Groups(own[own >= 0])
        slots = np.zeros(len(own), np.int64)
        slots[own >= 0] = groups.slots + 1
        lang = pa.array(list(places), pa.string()).take(pa.array(groups.distinct % n))
        word = table.dictionary.take(pa.array(groups.distinct // n)).cast(pa.string())
        rows = pa.StructArray.from_arrays([lang, word, pa.array(groups.counts)], ["lang", "word", "n"])
        lists = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
        values = [pa.array([uuid.uuid4().int >> 66]), pa.array([len(groups.order)]), pa.array([pack(slots)], pa.binary()), lists]
        return pa.RecordBatch.from_arrays(values, schema=layout)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, codes, places, size = [], [], {}, 0
        waiting = []
        for found in batches:
            for first, end, data, offsets in text_slices(found.column(1), SLICE_BYTES):
                own, docs, new = words_of(data, offsets)
                if not len(own):
                    continue
                langs = np.array([places.setdefault(x, len(places)) for x in found.column(2)[first:end].to_pylist()])
                table = own.dictionary_encode()
                waiting.append((table.indices.to_numpy(), langs[docs], np.flatnonzero(new)))
                words.append(table.dictionary)
                size += len(data)
                if size >= BLOCK_BYTES:
                    codes = [np.insert(w * len(places) + lang, at, -1) for w, lang, at in waiting]
                    yield row(words, codes, places)
                    words, waiting, places, size = [], [], {}, 0
        if words:
            yield row(words, [np.insert(w * len(places) + lang, at, -1) for w, lang, at in waiting], places)

    rows = docs.select(F.lit(0).alias("none"), "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return rows.mapInArrow(run, f"block bigint, n_tokens bigint, codes binary, words {WORDS}")


def _parted(words: pa.StructArray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order and bounds that deal a block's words to 2**bits ranges of their hashes."""
    texts = words.field("word").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    sums = prefix_hashes(np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]])
    parts = stretch_hashes(sums, offsets[:-1] - offsets[0], offsets[1:] - offsets[0]) >> np.uint64(64 - bits)
    order = np.argsort(parts, kind="stable")
    return order, np.searchsorted(parts[order], np.arange((1 << bits) + 1).astype(np.uint64))


def _dealt(blocks: DataFrame, bits: int) -> DataFrame:
    """Each block's words, one row for each range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            for i in range(len(found)):
                words = found.column(1)[i].values
                order, bounds = _parted(words, bits)
                parts = np.flatnonzero(np.diff(bounds))
                offsets = pa.array(np.append(bounds[parts], len(words)), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, words.take(pa.array(order)))
                block = pa.array([found.column(0)[i].as_py()] * len(parts), pa.int64())
                yield pa.RecordBatch.from_arrays([block, pa.array(parts, pa.int32()), lists], ["block", "part", "words"])

    return blocks.select("block", "words").mapInArrow(run, f"block bigint, part int, words {WORDS}")


def _ids(often: np.ndarray, bits: int, part: int) -> np.ndarray:
    """Numbers for the frequent entries of a range, which no other range gives, and 0 for the rest."""
    ids = np.where(often, np.cumsum(often) << bits | part, 0)
    if ids.max(initial=0) >> 32:
        raise ValueError("more frequent phrases than 32 bits can number; raise the least count")
    return ids


def _told(blocks: list[int], part: int, ids: list[np.ndarray], found: pa.StructArray) -> pa.Table:
    """One row for each block with its numbers; the first lists what was ``found``."""
    lists = pa.ListArray.from_arrays(pa.array([0] + [len(found)] * len(blocks), pa.int32()), found)
    arrays = [pa.array(blocks), pa.array([part] * len(blocks), pa.int32()), pa.array([pack(x) for x in ids], pa.binary()), lists]
    return pa.Table.from_arrays(arrays, ["block", "part", "ids", "found"])


def _names(told: pa.Table) -> np.ndarray:
    """All numbers given to a block, in the order of the ranges."""
    order = np.argsort(told.column("part").to_numpy())
    return np.concatenate([np.zeros(0, np.int64), *[unpack(told.column("ids")[int(i)].as_py()) for i in order]])


def _row(block: pa.Table, ids: np.ndarray) -> pa.Table:
    columns = {"block": [block.column("block")[0].as_py()], "ids": [pack(ids)]}
    return pa.Table.from_batches([record_batch(columns, pa.schema([("block", pa.int64()), ("ids", pa.binary())]))])


def _numbered(dealt: DataFrame, least: int, bits: int) -> DataFrame:
    """For each block and range the numbers of its words, 0 for those found less than ``least`` times in all. The first
    row of a range also lists the frequent words ``found``."""
    entry = pa.struct([("lang", pa.string()), ("word", pa.string()), ("id", pa.int64()), ("n", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        lists, part = table.column("words").combine_chunks(), table.column("part")[0].as_py()
        lang, word, n = lists.flatten().flatten()
        # No word holds a tab, so the joined text tells both apart.
        keys = pa.compute.binary_join_element_wise(lang, word, "\t").dictionary_encode()
        groups = Groups(keys.indices.to_numpy())
        total = groups.reduce(np.add, n.to_numpy())
        ids = _ids(total >= least, bits, part)
        often = pa.array(groups.order[groups.starts][ids > 0])
        values = [lang.take(often), word.take(often), pa.array(ids[ids > 0]), pa.array(total[ids > 0])]
        told = np.split(ids[groups.slots], np.cumsum(lists.value_lengths().to_numpy())[:-1])
        return _told(table.column("block").to_pylist(), part, told, pa.StructArray.from_arrays(values, fields=list(entry)))

    kind = "array<struct<lang:string,word:string,id:bigint,n:bigint>>"
    return dealt.groupBy("part").applyInArrow(run, f"block bigint, part int, ids binary, found {kind}")


def _first_round(blocks: DataFrame, numbers: DataFrame, bits: int) -> DataFrame:
    """The texts as numbers of frequent words; 0 stands for others and between pieces."""

    def run(block: pa.Table, told: pa.Table) -> pa.Table:
        order, _ = _parted(block.column("words")[0].values, bits)
        ids = np.zeros(len(order) + 1, np.int64)
        ids[order + 1] = _names(told)
        return _row(block, ids[unpack(block.column("codes")[0].as_py())])

    told = numbers.select("block", "part", "ids").groupBy("block")
    return blocks.groupBy("block").cogroup(told).applyInArrow(run, "block bigint, ids binary")


def _packed(ids: np.ndarray) -> tuple[Groups, np.ndarray]:
    """The permuted numbers of all phrases one word longer than those in ``ids``, and where these start."""
    at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    return Groups(mix(ids[at].astype(np.uint64) << np.uint64(32) | ids[at + 1].astype(np.uint64))), at


def _filters(texts: DataFrame, bits: int) -> DataFrame:
    """Each block's counts of longer phrases, in a filter for each of 2**bits ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            for i in range(len(found)):
                groups, _ = _packed(unpack(found.column(1)[i].as_py()))
                keys, counts, rows = groups.distinct, groups.counts, []
                parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
                for part, a, b in zip(*np.unique(parts, return_index=True), np.append(np.flatnonzero(np.diff(parts)) + 1, len(keys))):
                    rows.append((found.column(0)[i].as_py(), int(part), *filled(keys[a:b], counts[a:b], bits)))
                yield record_batch(dict(zip(FILTER.names, zip(*rows) if rows else [[]] * 6)), FILTER)

    return texts.mapInArrow(run, FILTER_FIELDS)


def _merged(filters: DataFrame, least: int, bits: int) -> DataFrame:
    """For each block and range the numbers of its phrases, 0 for those found less than ``least`` times in all. The
    first row of a range also lists the frequent phrases ``found``."""
    entry = pa.struct([("head", pa.int64()), ("tail", pa.int64()), ("id", pa.int64()), ("n", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        blocks, part = table.column("block").to_pylist(), table.column("part")[0].as_py()
        columns = [table.column(c).to_pylist() for c in ("width", "runs", "remainders", "counts")]
        entries = [emptied(part, bits, *x) for x in zip(*columns)]
        groups = Groups(np.concatenate([keys for keys, _ in entries]))
        n = groups.reduce(np.add, np.concatenate([counts for _, counts in entries]))
        often = n >= least
        ids = _ids(often, bits, part)
        phrases = restore(groups.distinct[often]).astype(np.int64)
        values = [phrases >> 32 & 0xFFFFFFFF, phrases & 0xFFFFFFFF, ids[often], n[often]]
        found = pa.StructArray.from_arrays([pa.array(v) for v in values], fields=list(entry))
        told = np.split(ids[groups.slots], np.cumsum([len(keys) for keys, _ in entries])[:-1])
        return _told(blocks, part, told, found)

    return filters.groupBy("part").applyInArrow(run, f"block bigint, part int, ids binary, found {FOUND}")


def _next_round(texts: DataFrame, merged: DataFrame) -> DataFrame:
    """The texts as numbers of the frequent phrases that start at each word."""

    def run(text: pa.Table, told: pa.Table) -> pa.Table:
        ids = unpack(text.column("ids")[0].as_py())
        groups, at = _packed(ids)
        longer = np.zeros(len(ids), np.int64)
        longer[at] = _names(told)[groups.slots]
        return _row(text, longer)

    told = merged.select("block", "part", "ids").groupBy("block")
    return texts.groupBy("block").cogroup(told).applyInArrow(run, "block bigint, ids binary")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words found ``least`` times or more within pieces (``lang``, ``phrase``, ``size``,
    ``n``), and each language's number of words (``lang``, ``total``)."""
    blocks = store(_blocks(docs), "phrase-blocks")
    tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    bits = max(3, (tokens // RANGE_TOKENS).bit_length())
    words = blocks.select(F.explode("words").alias("x")).select("x.*")
    totals = store(words.groupBy("lang").agg(F.sum("n").alias("total")), "phrase-totals")
    numbers = store(_numbered(_dealt(blocks, bits), least, bits), "phrase-words")
    texts = store(_first_round(blocks, numbers, bits), "phrase-texts")
    level = numbers.select(F.explode("found").alias("x")).select(
        "x.id", "x.lang", F.col("x.word").alias("phrase"), F.col("x.word").alias("last"), F.lit(1).alias("size"), "x.n"
    )
    levels = level
    for size in range(2, longest + 1):
        merged = store(_merged(_filters(texts, bits), least, bits), "phrase-counts")
        found = merged.select(F.explode("found").alias("x")).select("x.*")
        head = level.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("before"))
        tail = level.select(F.col("id").alias("tail"), "last")
        level = found.join(head, "head").join(tail, "tail").select(
            "id", "lang", F.concat_ws(" ", "before", "last").alias("phrase"), "last", F.lit(size).alias("size"), "n"
        )
        level = store(level, "phrases")
        levels = levels.union(level)
        if size < longest:
            texts = store(_next_round(texts, merged), "phrase-texts")
    return levels.select("lang", "phrase", "size", "n"), totals


def _parts(words: str, first, size) -> F.Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, absorb: int = 100) -> DataFrame:
    """Phrases of two words or more by language, with count ``a``, the counts ``l`` and ``r`` of the two parts at their
    weakest cut, the language's ``n`` words and the ``score`` 1000 a n / (l r), rounded down.

    A phrase inside a longer one with at least ``absorb`` percent of its count is left out.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    phrases = store(phrases, "phrases")
    longer = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    inside = longer.where("size > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "n")
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = longer.join(inside, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < absorb * F.col("n"))
    )
    cuts = kept.select("lang", "phrase", "words", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _parts("words", 1, F.col("k")).alias("left"), _parts("words", F.col("k") + 1, F.col("size")).alias("right"))
    count = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    cuts = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"]).join(totals, "lang")
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = cuts.withColumn("above", (F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("total")).cast("decimal(38,0)"))
    cuts = cuts.withColumn("below", (whole("l") * whole("r")).cast("decimal(38,0)")).withColumn("score", F.expr("above div below"))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("x"))
    return best.select("lang", "phrase", "x.a", "x.l", "x.r", "x.n", "x.score")


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases of the highest score."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    rows = top_per_group(collocations(read(spark, folder, "documents")), ["lang"], order, 2000)
    return rows.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
