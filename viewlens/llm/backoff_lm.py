"""Language-model scores from a weighted backoff automaton that is learned from part of the documents.

States are the last one or two words, arcs the words seen after them at least twice, each with its smoothed probability.
Where a state has no arc for the next word, its failure arc leads to the state of one word less, at a weight that
makes the probabilities of all next words sum to one. The last state knows single words, from additive smoothing.

The automaton grows with the corpus, so no task holds all of it. Texts are coded in blocks. Each block sends its runs of
one to three words, packed and split by ranges of their hashes, to the tasks that add up these ranges, and gets back the
counts of its own runs. The failure weights of the states that it passes come in the same way: for each arc, one of the
blocks that hold it adds the arc's share to its state.

Defined results: NULL and empty texts consist of the end token; doc_ids may repeat or be NULL, each row is scored
by itself (a NULL is not held out); an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.bpe import text_slices
from viewlens.llm.hashing import BASE, mix, word_hashes
from viewlens.llm.packing import pack, pack_keys, ranges, record_batch, unpack, unpack_keys
from viewlens.llm.tables import passing_folder, read, store, store_only

END = np.uint64(1)
BLOCK_BYTES = 8 << 20
RANGE_TOKENS = 1 << 19
LEAST = 2
BLOCK = "block bigint, doc_ids array<bigint>, lengths array<int>, trained array<boolean>, codes binary, words binary"
PIECE = "size int, part int, keys binary, values array<binary>"
ANSWER = "block bigint, size int, part int, distinct bigint, answer binary"
PASSED = "block bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, n_known array<bigint>"
PASSED += ", base array<double>, arcs array<double>, failed array<binary>"
PASSED += ", pieces array<struct<size: int, part: int, keys: binary, values: array<binary>>>"


class Runs(NamedTuple):
    """A block's tokens: places in ``words`` of each and of the one before, and places in the sorted distinct hashes of
    ``pairs`` and ``triples`` of the run that ends there (a text's first token ends no triple: -1)."""

    starts: np.ndarray
    words: np.ndarray
    last: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    triples: np.ndarray
    triple: np.ndarray


def _key(*words: np.ndarray) -> np.ndarray:
    total = np.zeros(len(words[0]), np.uint64)
    for word in words:
        total = mix(total * np.uint64(BASE) + word + np.uint64(len(words)))
    return total


def _coded(docs: DataFrame, trained: Column) -> DataFrame:
    """Blocks of texts: their distinct ``words`` (hashes), and the tokens as places in ``words``."""

    def row(ids: list, flags: list, parts: list[np.ndarray], lengths: list[int]) -> pa.RecordBatch:
        words, codes = np.unique(np.concatenate(parts), return_inverse=True)
        values = [[uuid.uuid4().int >> 66], [ids], [lengths], [flags], [pack(codes.astype(np.int64))], [pack_keys(words)]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.binary(), pa.binary()]
        names = ["block", "doc_ids", "lengths", "trained", "codes", "words"]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, flags, parts, lengths, size = [], [], [], [], 0
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1), 3 << 19):
                hashes, bounds = word_hashes(data, offsets)
                parts.append(np.insert(hashes, bounds[1:], END))
                lengths += (np.diff(bounds) + 1).tolist()
                ids += batch.column(0)[first:end].to_pylist()
                flags += batch.column(2)[first:end].to_pylist()
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield row(ids, flags, parts, lengths)
                    ids, flags, parts, lengths, size = [], [], [], [], 0
        if ids:
            yield row(ids, flags, parts, lengths)

    rows = docs.select(F.col("doc_id").cast("bigint"), "text", trained.alias("trained"))
    return rows.mapInArrow(run, BLOCK)


def _opened(x: dict) -> Runs:
    # Places in a block fit 32 bits, which halves what a task holds of each token.
    words, last = unpack_keys(x["words"]), unpack(x["codes"]).astype(np.int32)
    lengths = np.array(x["lengths"], np.int64)
    starts = np.cumsum(lengths) - lengths
    before = np.roll(last, 1)
    before[starts] = np.searchsorted(words, END)
    pairs, pair = np.unique(_key(words[before], words[last]), return_inverse=True)
    pair = pair.astype(np.int32)
    inner = np.ones(len(last), bool)
    inner[starts] = False
    triple = np.full(len(last), -1, np.int32)
    triples, triple[inner] = np.unique(_key(words[np.roll(before, 1)[inner]], words[before[inner]], words[last[inner]]), return_inverse=True)
    return Runs(starts, words, last, before, pairs, pair, triples, triple)


def _pieces(size: int, keys: np.ndarray, values: list[np.ndarray], parts: int) -> list[dict]:
    """Sorted keys with their values, split into ``parts`` equal ranges of all possible keys."""
    return [
        {"size": size, "part": i, "keys": pack_keys(keys[a:b]), "values": [pack(v[a:b]) for v in values]}
        for i, a, b in ranges(keys, parts)
    ]


def _counted(blocks: DataFrame, parts: int, sizes: range) -> DataFrame:
    """All runs of ``sizes`` words of each block, with how often its training texts hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                x = batch.slice(i, 1).to_pylist()[0]
                runs, used = _opened(x), np.repeat(np.array(x["trained"], bool), x["lengths"])
                levels = [(runs.words, runs.last), (runs.pairs, runs.pair), (runs.triples, runs.triple)]
                for size in sizes:
                    keys, places = levels[size - 1]
                    n = np.bincount(places[used & (places >= 0)], minlength=len(keys)).astype(np.int64)
                    rows = _pieces(size, keys, [n], parts)
                    if rows:
                        yield pa.RecordBatch.from_pylist([{"block": x["block"], **r} for r in rows], layout)

    layout = pa.schema(
        [("block", pa.int64()), ("size", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("values", pa.list_(pa.binary()))]
    )
    return blocks.mapInArrow(run, f"block bigint, {PIECE}")


def _answered(pieces: DataFrame, weights: bool) -> DataFrame:
    """Adds up the values of equal keys and answers every piece, in the order of its keys.

    Counts are answered by twice the total, plus one for the one block that adds the arc to its state; totals of longer
    runs below ``LEAST`` by 0. With ``weights``, the values are what a state's arcs take of its own probability and of
    the next state's, as whole numbers and what to divide them by; the answer is the logarithm of its failure weight.
    """

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda x: x["block"])
        keys = [unpack_keys(x["keys"]) for x in rows]
        bounds = np.cumsum([len(k) for k in keys])[:-1]
        distinct, first, places = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        column = lambda k: np.concatenate([unpack(x["values"][k]) for x in rows])
        total = lambda k: np.bincount(places, column(k), len(distinct))

        def share(k: int) -> np.ndarray:
            whole, given = np.ones(len(distinct)), column(k + 1)
            whole[places[given > 0]] = given[given > 0]
            return total(k) / whole

        if weights:
            answers = np.log10((1 - share(0)) / (1 - share(2))).astype(np.float32).astype(np.float64)[places]
            seen = 0
        else:
            n = total(0).astype(np.int64)
            seen = int((n > 0).sum())
            if rows[0]["size"] > 1:
                n[n < LEAST] = 0
            answers = 2 * n[places]
            answers[first[n > 0]] += 1
        columns = {name: [x[name] for x in rows] for name in ("block", "size", "part")}
        columns["distinct"] = [seen] + [0] * (len(rows) - 1)
        columns["answer"] = [pack(a) for a in np.split(answers, bounds)]
        return pa.Table.from_batches([record_batch(columns, layout)])

    layout = pa.schema(
        [("block", pa.int64()), ("size", pa.int32()), ("part", pa.int32()), ("distinct", pa.int64()), ("answer", pa.binary())]
    )
    return pieces.groupBy("size", "part").applyInArrow(run, ANSWER)


def _joined(answers: pa.Table, size: int, kind: type = np.int64) -> np.ndarray:
    rows = sorted((x for x in answers.to_pylist() if x["size"] == size), key=lambda x: x["part"])
    return np.concatenate([np.zeros(0, kind), *[unpack(x["answer"], kind) for x in rows]])


def _passed(blocks: DataFrame, answers: DataFrame, everything: int, parts: int) -> DataFrame:
    """Half a count is taken from each arc, and half a count added to each single word; ``everything`` and all counts are
    doubled to stay whole. Per text the sum of its arcs' probabilities (log10); per token the states that it leaves by a failure arc; and
    what the block's own arcs add to their states."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        x = block.to_pylist()[0]
        runs = _opened(x)
        total = lambda v: np.add.reduceat(v, runs.starts)
        words, pairs, triples = (_joined(answers, size) for size in (1, 2, 3))
        single, context = (words >> 1)[runs.last], (words >> 1)[runs.before]
        two, three = (pairs >> 1)[runs.pair], np.append(triples >> 1, 0)[runs.triple]
        longer = np.roll(two, 1)
        longer[runs.starts] = 0
        n_known = total((single > 0).astype(np.int64))
        arcs = (2 * single + 1) / everything
        base = total(np.log10(arcs))
        np.divide(2 * two - 1, 2 * context, out=arcs, where=two > 0)
        np.divide(2 * three - 1, 2 * longer, out=arcs, where=three > 0)
        arcs = total(np.log10(arcs, out=arcs))

        def one_of_each(answers: np.ndarray, places: np.ndarray) -> np.ndarray:
            at = np.zeros(len(answers), np.int32)
            at[places[places >= 0]] = np.flatnonzero(places >= 0)
            return at[answers & 1 > 0]

        def states(size: int, keys: np.ndarray, of: np.ndarray, left: np.ndarray, own: np.ndarray, shares: list) -> tuple[bytes, list[dict]]:
            """Which states (``of`` each token) are left by a failure arc, and what the ``own`` arcs take of theirs."""
            taken = [np.zeros(len(keys), np.int64) for _ in shares]
            for k in (0, 2):
                taken[k] = np.bincount(of[own], shares[k], len(keys)).astype(np.int64)
                taken[k + 1][of[own]] = shares[k + 1]
            sent = taken[0] > 0
            sent[of[left]] = True
            pieces = _pieces(size, keys[sent], [v[sent] for v in taken], parts)
            return pack(np.where(left, np.cumsum(sent)[of], 0)), pieces

        own = one_of_each(pairs, runs.pair)
        shares = [2 * two[own] - 1, 2 * context[own], 2 * single[own] + 1, everything]
        one, pieces = states(1, runs.words, runs.before, (context >= LEAST) & (two == 0), own, shares)
        own = one_of_each(triples, runs.triple)
        shares = [2 * three[own] - 1, 2 * longer[own], 2 * two[own] - 1, 2 * context[own]]
        both, more = states(2, runs.pairs, np.roll(runs.pair, 1), (longer > 0) & (three == 0), own, shares)
        columns = {
            "block": [x["block"]], "doc_ids": [x["doc_ids"]], "held_out": [[not t for t in x["trained"]]],
            "lengths": [x["lengths"]], "n_known": [n_known], "base": [base], "arcs": [arcs], "failed": [[one, both]], "pieces": [pieces + more],
        }
        return pa.Table.from_batches([record_batch(columns, layout)])

    piece = pa.struct([("size", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("values", pa.list_(pa.binary()))])
    layout = pa.schema(
        [
            ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
            ("lengths", pa.list_(pa.int32())), ("n_known", pa.list_(pa.int64())), ("base", pa.list_(pa.float64())),
            ("arcs", pa.list_(pa.float64())), ("failed", pa.list_(pa.binary())), ("pieces", pa.list_(piece)),
        ]
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, PASSED)


def _scored(passed: DataFrame, weights: DataFrame) -> DataFrame:
    """Each text's scores, with the weights of the failure arcs that it takes."""

    def run(block: pa.Table, weights: pa.Table) -> pa.Table:
        x = block.to_pylist()[0]
        lengths = np.array(x["lengths"], np.int64)
        scores = np.array(x["arcs"])
        for size, slots in enumerate(x["failed"], 1):
            known = np.append(0.0, _joined(weights, size, np.float64))
            scores += np.add.reduceat(known[unpack(slots)], np.cumsum(lengths) - lengths)
        columns = {
            "doc_id": x["doc_ids"], "held_out": x["held_out"], "n_tokens": lengths, "n_known": x["n_known"],
            "base_score": x["base"], "score": scores,
        }
        return pa.Table.from_batches([record_batch(columns, layout)])

    layout = pa.schema(
        [
            ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
            ("base_score", pa.float64()), ("score", pa.float64()),
        ]
    )
    names = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    return passed.drop("pieces").groupBy("block").cogroup(weights.groupBy("block")).applyInArrow(run, names)


def score(docs: DataFrame, trained: Column) -> DataFrame:
    """Scores every document with the model of those where ``trained`` holds."""
    with passing_folder(docs.sparkSession, "lm-counts") as folder:
        blocks = store(_coded(docs, trained), "blocks", folder)
        used = F.aggregate(F.zip_with("lengths", "trained", lambda n, t: F.when(t, n).otherwise(0)), F.lit(0).cast("bigint"), lambda a, n: a + n)
        held = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
        tokens, size = (x or 0 for x in blocks.agg(F.sum(used), F.sum(held)).first())
        parts = 8 + size // RANGE_TOKENS
        # Runs of three words take as much room as all others, so they follow once the rows shuffled for those are freed.
        shorter = store_only(_answered(_counted(blocks, parts, range(1, 3)), weights=False), "shorter", folder)
        longest = store_only(_answered(_counted(blocks, parts, range(3, 4)), weights=False), "longest", folder)
        words = shorter.where("size = 1").agg(F.sum("distinct")).first()[0] or 0
        passed = store_only(_passed(blocks, shorter.union(longest), 2 * tokens + words + 1, parts), "lm-passed")
    pieces = passed.select("block", F.explode("pieces").alias("x")).select("block", "x.*")
    scored = _scored(passed, _answered(pieces, weights=True))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents; a fifth of them, by checksum of doc_id, is held out from training."""
    trained = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 1, F.lit(True))
    return score(read(spark, folder, "documents"), trained)
