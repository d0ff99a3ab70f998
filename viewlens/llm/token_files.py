"""Token ids in compact files: blocks of ids are transposed into planes, and each plane is compressed by itself.

The bytes (or bits) of one rank of all the ids of a block lie together, so that the nearly constant high planes
shrink to almost nothing. A file is a run of segments in the order of doc_id. Each starts with a header that holds
its documents and the index of its blocks: where each plane starts and how long it is. A line feed ends a segment.

Spark's text writer and binary reader move the bytes, so files can lie in any store that Spark reaches, and tasks
that are run again leave no half-written or double files.

Defined results: a NULL text has no ids of its own; repeated and NULL doc_ids keep one entry for each row, NULLs
first; an empty table gives files without segments; other columns are not read.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.bpe import _tokenizer, encode_slice, folded, text_slices, tokenizer_text
from viewlens.llm.tables import read, store
from viewlens.session import run_folder

MAGIC = b"IDPLANES"
BLOCK = 1 << 16


def pack_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of one block of unsigned 32-bit ids: 4 of bytes or 32 of bits, lowest rank first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little"), axis=0)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(np.ascontiguousarray(plane).tobytes()) for plane in planes.T]


def unpack_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block, from its planes."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(x), np.uint8) for x in planes], axis=1)
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view("<u4").ravel()


def pack_segment(doc_ids: list, lengths: np.ndarray, ids: np.ndarray, bits: bool = False) -> bytes:
    index, body, at = [], [], 0
    for first in range(0, len(ids), BLOCK):
        planes = pack_planes(ids[first : first + BLOCK], bits)
        index.append([at, *map(len, planes)])
        at += sum(map(len, planes))
        body += planes
    header = {"doc_ids": doc_ids, "lengths": lengths.tolist(), "n_ids": len(ids), "block": BLOCK, "index": index}
    packed = zstandard.ZstdCompressor(level=1).compress(json.dumps(header).encode())
    return b"".join([MAGIC, struct.pack("<QQ", len(packed), at), packed, *body])


def segments(content: memoryview) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """The documents' doc_ids, numbers of ids, and ids, segment by segment."""
    at = 0
    while at < len(content):
        if content[at : at + 8] != MAGIC:
            raise ValueError(f"no segment starts at byte {at}")
        size, body = struct.unpack("<QQ", content[at + 8 : at + 24])
        header = json.loads(zstandard.ZstdDecompressor().decompress(content[at + 24 : at + 24 + size]))
        start, left, blocks = at + 24 + size, header["n_ids"], []
        for first, *lengths in header["index"]:
            bounds = start + first + np.append(0, np.cumsum(lengths))
            planes = [content[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            blocks.append(unpack_planes(planes, min(left, header["block"])))
            left -= header["block"]
        yield header["doc_ids"], np.array(header["lengths"], np.int64), np.concatenate(blocks or [np.zeros(0, "<u4")])
        at = start + body + 1


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = 1, bits: bool = False) -> None:
    """Encodes all texts, with ``end_id`` after each, and writes their ids to ``path`` in ascending order of doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                ids, bounds = encode_slice(folded(data, tokenizer), offsets, _tokenizer(tokenizer))
                if end_id is not None:
                    ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                segment = pack_segment(batch.column(0)[first:end].to_pylist(), np.diff(bounds), ids, bits)
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["segment"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    packed = ordered.mapInArrow(run, "segment binary")
    packed.select(F.col("segment").cast("string")).write.option("lineSep", "\n").text(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``file``, ``first`` (ids before it in the file), ``doc_id`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. The names of the files sort as their documents do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                before = 0
                for doc_ids, lengths, ids in segments(memoryview(content.as_buffer())):
                    bounds = np.append(0, np.cumsum(lengths))
                    values = pa.Array.from_buffers(
                        pa.binary(), len(lengths),
                        [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)],
                    )
                    columns = [
                        pa.array([name] * len(lengths), pa.string()), pa.array(before + bounds[:-1], pa.int64()),
                        pa.array(doc_ids, pa.int64()), values,
                    ]
                    before += len(ids)
                    yield pa.RecordBatch.from_arrays(columns, ["file", "first", "doc_id", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.mapInArrow(run, "file string, first bigint, doc_id bigint, ids binary")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents, reads the files back and returns each document's place, size and checksum."""
    path = run_folder(spark, "token-files")
    write_ids(read(spark, folder, "documents"), tokenizer_text("word_bpe_49k.json"), path)
    rows = read_ids(spark, path).select(
        "file", "first", "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )
    rows = store(rows, "token-file-index")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(files, "file").select("doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
