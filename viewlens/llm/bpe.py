"""BPE encoding and decoding: encode every distinct word once, put its ids back by position, decode by an id table.

Texts are cut before white space that follows a visible character. Byte-pair encoders never join tokens over such a
cut, so a document's ids are its words' ids in order. Each task builds the table of the distinct words of the texts
at hand, encodes only that table with the tokenizers library, and takes every word's ids by its place in the table.
No word leaves its task: sending each occurrence to a table shared by all tasks would move several times the input.
Decoding takes every id's bytes from a table of the vocabulary and joins them by document.

Defined results: a NULL text encodes as an empty one, to no ids; NULL ids decode to a NULL text; repeated rows and
repeated or NULL doc_ids are kept as they are; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.hashing import LOWER
from viewlens.llm.tables import read

SLICE_BYTES = 4 << 20
ENCODED_AT_ONCE = 4_000
MOST_KNOWN_WORDS = 250_000
KNOWN_WORDS: dict[int, dict[str, bytes]] = {}


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON file from ``folder``, by default the one that TOKENIZER_DIR names.

    The driver reads the file and sends its text with the tasks, so executors need no copy of it.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@lru_cache(maxsize=None)
def _tokenizer(text: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of documents of about ``limit`` bytes: first, end, their UTF-8 bytes and each document's offsets in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: at each document's start, and at ASCII white space right after a visible character."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    visible = (data > 32) & (data < 127)
    # The last byte of a two-byte character from U+00C0 on; none of those is white space.
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    starts = np.zeros(len(data), bool)
    starts[1:] = space[1:] & visible[:-1]
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(starts)


def take_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of all the runs, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@lru_cache(maxsize=None)
def _folding(tokenizer: str) -> np.ndarray | None:
    """What the tokenizer itself makes of single bytes before it looks at words: lower case, or one kind of space."""
    rule = json.loads(tokenizer).get("normalizer") or {}
    rules = rule.get("normalizers", [rule])
    spaces = lambda r: r.get("pattern") == {"Regex": r"\s+"} and r.get("content") == " "
    if any(r.get("type") not in ("NFC", "Lowercase") and not spaces(r) for r in rules):
        return None
    table = LOWER.copy() if any(r.get("type") == "Lowercase" for r in rules) else np.arange(256, dtype=np.uint8)
    if any(map(spaces, rules)):
        table[9:14] = 32
    return table


def folded(data: np.ndarray, tokenizer: str) -> np.ndarray:
    """``data`` with the same ids but fewer distinct words, where the tokenizer doesn't tell them apart."""
    table = _folding(tokenizer)
    return data if table is None else table[data]


def encode_words(words: list[str], tokenizer) -> list[bytes]:
    """Each word's ids as 32-bit integers. A worker remembers the first words that it meets, up to a fixed number."""
    known = KNOWN_WORDS.setdefault(id(tokenizer), {})
    table = list(map(known.get, words))
    new = [i for i, ids in enumerate(table) if ids is None]
    for first in range(0, len(new), ENCODED_AT_ONCE):
        places = new[first : first + ENCODED_AT_ONCE]
        encoded = tokenizer.encode_batch_fast([words[i] for i in places], add_special_tokens=False)
        for i, x in zip(places, encoded, strict=True):
            table[i] = array("i", x.ids).tobytes()
    for i in new[: MOST_KNOWN_WORDS - len(known)] if len(known) < MOST_KNOWN_WORDS else []:
        known[words[i]] = table[i]
    return table


def encode_slice(data: np.ndarray, offsets: np.ndarray, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all the documents, and each document's offsets in them."""
    starts = word_starts(data, offsets)
    bounds = np.append(starts, len(data))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    table = encode_words(words.dictionary.to_pylist(), tokenizer)
    lengths = np.fromiter(map(len, table), np.int64, len(table)) // 4
    flat = np.frombuffer(b"".join(table), np.int32)
    places = words.indices.to_numpy()
    counts = lengths[places]
    ids = flat[take_runs((np.cumsum(lengths) - lengths)[places], counts)]
    return ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's ``doc_id`` and ``ids``. ``tokenizer`` is the text of a tokenizers JSON file of kind BPE."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                ids, bounds = encode_slice(folded(data, tokenizer), offsets, _tokenizer(tokenizer))
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


@lru_cache(maxsize=2)
def pieces(tokenizer: str) -> pa.Array:
    """The bytes of every id of a byte-level tokenizer."""
    if ((json.loads(tokenizer).get("decoder")) or {}).get("type") != "ByteLevel":
        raise ValueError("only byte-level tokenizers can be decoded by piece")
    # Byte-level vocabularies write a visible byte as its own character and the others, in order, from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    own = _tokenizer(tokenizer)
    table = [b""] * (max(own.get_vocab().values()) + 1)
    for piece, i in own.get_vocab().items():
        table[i] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
    return pa.array(table, pa.large_binary())


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded``, the text of the column ``ids``; bytes that are not UTF-8 become U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch[first : first + 1000]
                lists = part.column(part.schema.get_field_index("ids"))
                found = pieces(tokenizer).take(lists.flatten())
                bounds = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
                offsets = np.frombuffer(found.buffers()[1], np.int64)[bounds]
                text = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), found.buffers()[2]]
                )
                try:
                    text = text.cast(pa.string())
                except pa.ArrowInvalid:
                    text = pa.array([x.decode("utf-8", "replace") for x in text.to_pylist()], pa.string())
                if lists.null_count:
                    text = pa.compute.if_else(lists.is_valid(), text, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text that they decode to."""
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    coded = decode(encode(read(spark, folder, "documents"), tokenizer), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
