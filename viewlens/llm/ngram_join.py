"""Near-duplicate documents: all pairs whose sets of word n-grams reach a Jaccard similarity, as connected groups.

Documents are first brought together so that no similar pair is torn apart. A pair over the threshold differs in at
most d n-grams, d following from its sizes. Each set is dealt by hash into d + q parts, so such a pair has at least
q parts in common. Documents with fewer repeated parts than that have no partner and drop out; the rest are grouped
by the parts they share. Sets are compared within sizes that allow a similar pair, so each is dealt for two sizes.
This is done twice. A small q takes few parts, but lets documents stay that share only common passages, and these hang
together in groups that grow with the corpus. Those that stay are dealt again with a large q, which leaves them out.

Within a group, a T-occurrence search finds the partners of each document: its short inverted lists are merged, and
only documents that occur in them often enough are probed in the long ones (DivideSkip). Documents that are already
connected are not compared again, so large groups of copies do not cost a comparison for each pair. Large groups are
searched in pairs of blocks. Equal texts are collapsed at the start.

Defined results: a text without words has an empty set and no links; NULL counts as such a text; rows that share a
doc_id are one document with the links of all of them; a NULL doc_id has no component; an empty table gives an empty
result; other columns are not read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.bpe import take_runs, text_slices
from viewlens.llm.components import components
from viewlens.llm.hashing import mix, shingle_sets
from viewlens.llm.tables import broadcast_if_small, read, store, store_only

HASH_SLICE = 3 << 19
BLOCK = 3000
COARSE, FINE = 16, 1


@lru_cache(maxsize=4)
def size_classes(percent: int) -> list[int]:
    """Lower bounds of classes of set sizes, such that similar sets are in the same or in neighbouring classes."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return bounds


def part_keys(hashes: np.ndarray, percent: int, coarse: int = COARSE) -> Iterator[tuple[np.ndarray, int]]:
    """For the two size classes in which the set can meet partners: its parts' keys, and how many must be shared.

    That number is one ``coarse``-th of the n-grams by which similar sets can differ.
    """
    if not len(hashes):
        return
    bounds = size_classes(percent)
    own = bisect_right(bounds, len(hashes)) - 1
    for level in (own, own + 1):
        largest = bounds[level + 1] - 1
        apart = (100 - percent) * (200 * largest // (100 + percent)) // 100
        common = 1 + apart // coarse
        places = (hashes % np.uint64(apart + common)).astype(np.int64)
        sums = np.zeros(apart + common, np.uint64)
        np.add.at(sums, places, mix(hashes ^ np.uint64(level + 1)))
        filled = np.flatnonzero(np.bincount(places, minlength=apart + common))
        keys = mix(sums[filled] + filled.astype(np.uint64))
        needed = common - (apart + common - len(filled))
        if needed <= 0:  # the shared parts may all be empty ones: single n-grams then make sure of a common key
            first = hashes[: len(hashes) - (percent * len(hashes) + 99) // 100 + 1]
            keys = np.append(keys, mix(first + np.uint64(level)))
        yield keys, max(1, needed)


def _posted(docs: DataFrame, length: int, percent: int, coarse: int) -> DataFrame:
    """Each document's keys: ``key``, ``doc``, ``slot`` (which of its two size classes) and ``needed``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column(1), HASH_SLICE):
                keys, docs, slots, needs, sizes = [], [], [], [], []
                for i, hashes in enumerate(shingle_sets(data, offsets, length), first):
                    for slot, (found, needed) in enumerate(part_keys(hashes, percent, coarse)):
                        keys.append(found)
                        sizes.append(len(found))
                        docs.append(batch.column(0)[i].as_py())
                        slots.append(slot)
                        needs.append(needed)
                if keys:
                    spread = lambda values, kind: pa.array(np.repeat(np.array(values, kind), sizes))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), spread(docs, np.int64), spread(slots, np.int8),
                         spread(needs, np.int32)],
                        ["key", "doc", "slot", "needed"],
                    )

    return docs.select("doc_id", "text").mapInArrow(run, "key bigint, doc bigint, slot tinyint, needed int")


def _repeated(docs: DataFrame, length: int, percent: int, coarse: int) -> DataFrame:
    """The keys that other documents have too: ``key``, ``doc``, ``slot``, ``needed``, how many have it (``n``), and the
    smallest of them (``near``)."""
    shared = Window.partitionBy("key")
    rows = _posted(docs, length, percent, coarse)
    return rows.withColumns({"n": F.count("*").over(shared), "near": F.min("doc").over(shared)}).where("n > 1")


def _families(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Documents that may have partners, as ``node``, with the ``family`` that holds all of these.

    If two documents share q keys, the rarest of these is among the first of either one's keys, by rising frequency, when
    the last q - 1 are left out. So only the first ones link, and passages that very many documents share seldom do.
    """
    needed = F.min("needed").alias("needed")
    left = _repeated(docs, length, percent, COARSE).groupBy("doc", "slot").agg(F.count("*").alias("n"), needed)
    left = store_only(left.where("n >= needed").select(F.col("doc").alias("doc_id")).distinct(), "ngram-left")
    rows = _repeated(docs.join(broadcast_if_small(left), "doc_id", "left_semi"), length, percent, FINE)
    rows = rows.groupBy("doc", "slot").agg(F.sort_array(F.collect_list(F.struct("n", "key", "near"))).alias("keys"), needed)
    first = F.slice("keys", F.lit(1), F.size("keys") - F.col("needed") + 1)["near"]
    edges = rows.where("size(keys) >= needed").select("doc", F.explode(F.array_distinct(first)).alias("near")).distinct()
    edges = store_only(edges, "ngram-families")
    found = components(edges.select(F.col("doc").alias("u"), F.col("near").alias("v")))
    nodes = edges.select(F.col("doc").alias("node")).distinct().join(found, "node", "left")
    return nodes.select("node", F.coalesce("component", "node").alias("family"))


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """Each document's number of n-grams and, if it has a ``family``, the n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1), HASH_SLICE):
                found = shingle_sets(data, offsets, length)
                family = batch.column(2)[first:end]
                grams = [x.tobytes() if f else None for x, f in zip(found, family.is_valid().to_pylist(), strict=True)]
                columns = [batch.column(0)[first:end], family, pa.array(map(len, found), pa.int64()), pa.array(grams, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "family", "n", "grams"])

    return docs.select("doc_id", "text", "family").mapInArrow(run, "doc_id bigint, family bigint, n bigint, grams binary")


def search(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Enough similar pairs of ``sets`` (places in the list) to connect all that are connected by similar pairs.

    With ``side``, only pairs of different sides count.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    sets = [sets[i] for i in order]
    side = None if side is None else side[order]
    sizes = np.array([len(x) for x in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    postings = np.repeat(np.arange(len(sets)), sizes)[np.argsort(tokens, kind="stable")]
    lengths = np.bincount(tokens)
    starts = np.cumsum(lengths) - lengths
    label, pairs, at = np.arange(len(sets)), [], np.append(0, np.cumsum(sizes))
    for x in range(1, len(sets)):
        own = tokens[at[x] : at[x + 1]]
        least = -(-percent * len(own) // 100)
        often = max(1, least // 8)
        ranked = np.argsort(lengths[own], kind="stable")
        short, long = own[ranked[: len(own) - least + often]], np.sort(ranked[len(own) - least + often :])
        merged = np.bincount(postings[take_runs(starts[short], lengths[short])], minlength=x)[:x]
        near = np.flatnonzero((merged >= often) & (100 * sizes[:x] >= percent * len(own)) & (label[:x] != label[x]))
        if side is not None:
            near = near[side[near] != side[x]]
        near, probed = near[np.argsort(-merged[near], kind="stable")], sets[x][long]
        while len(near):
            y, near = near[0], near[1:]
            places = np.minimum(np.searchsorted(sets[y], probed), sizes[y] - 1)
            both = merged[y] + np.count_nonzero(sets[y][places] == probed)
            if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                pairs.append((int(order[x]), int(order[y])))
                label[label == label[x]] = label[y]
                near = near[label[near] != label[x]]
    return pairs


def _searched(sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between documents of the same family, searched in blocks of documents of similar size."""
    rank = F.row_number().over(Window.partitionBy("family").orderBy("n", "doc_id"))
    placed = sets.select("doc_id", "family", "n").withColumn("block", F.floor((rank - 1) / BLOCK))
    placed = store(placed.groupBy("doc_id", "family").agg(F.max("block").alias("block"), F.max("n").alias("n")), "ngram-blocks")
    blocks = placed.groupBy("family", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    other = blocks.select("family", F.col("block").alias("upper"), F.col("least").alias("from"))
    pairs = blocks.join(other, "family").where(
        (F.col("block") <= F.col("upper")) & (100 * F.col("most") >= percent * F.col("from"))
    )
    pairs = pairs.select("family", F.col("block").alias("lower"), "upper")
    tasks = pairs.select("family", "lower", "upper", F.explode(F.array_distinct(F.array("lower", "upper"))).alias("block"))
    dealt = sets.select("doc_id", "grams").join(placed.join(tasks, ["family", "block"]), "doc_id")

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(x, np.uint64) for x in group["grams"]]
        across = (group["lower"] != group["upper"]).any()
        links = search(found, percent, group["block"].to_numpy() if across else None)
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["u", "v"], dtype="int64")

    return dealt.groupBy("family", "lower", "upper").applyInPandas(run, "u bigint, v bigint")


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, the size of its set of ``length``-word n-grams, and ``component_id``, the smallest
    doc_id that links lead to. Two documents link if the similarity of their sets is ``percent`` or more."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    digests = docs.select("doc_id", F.sha1("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("same"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(first, "digest").where("doc_id <> same").select("doc_id", "same").distinct()
    copies = store(copies, "ngram-copies")
    single = docs.where("doc_id IS NOT NULL").join(broadcast_if_small(copies.select("doc_id")), "doc_id", "left_anti")
    families = store(_families(single, length, percent), "ngram-families")
    families = broadcast_if_small(families.withColumnRenamed("node", "doc_id"))
    sets = store(_sets(docs.join(families, "doc_id", "left"), length), "ngram-sets")
    links = _searched(sets.where("family IS NOT NULL AND n > 0"), percent)
    # Copies of a text without words stay apart.
    sizes = sets.groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
    same = copies.join(sizes.where("n_shingles > 0"), "doc_id").select(F.col("doc_id").alias("u"), F.col("same").alias("v"))
    found = components(links.union(same)).withColumnRenamed("node", "doc_id")
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are linked to one with a smaller doc_id."""
    found = similar_documents(docs, length, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_if_small(store(found, "ngram-dropped")), "doc_id", "left_anti").select(docs.columns)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, linked where 85 % of their four-word n-grams agree."""
    return similar_documents(read(spark, folder, "documents"), 4, 85)
