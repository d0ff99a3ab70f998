"""BPE encoding, decoding and token files against the tokenizers library used on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from viewlens.llm import bpe, token_files

ODD = [
    None, "", " ", "\n\n", "a", "  two  spaces ", "tab\t\tand\r\nline\x0bfeed\x0c", "café au lait, é   x",
    "wide　 space  thin  x   y", "\x1c \x1d!\x1f a\x85 b", "end<|endoftext|> of <|endoftext|>text",
    "你好 世界 \U0001f600 \U0001f600‍ x", "it's we'll I'M 12345 3.14 -- !!! ###", "Å é ΣΟΣ İ",
    "x" * 5000, "the cat " * 3000, " ́ combining", "ÿ Ā ߿ ࠀ z",
]


def mixed_texts(n: int = 150) -> list[str]:
    rng = random.Random(5)
    alphabet = "ab E9'.,!\n\t  é  　́ß世\U0001f600<|>\x1f\x85Ãİ"
    return ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(ODD + mixed_texts())]
    rows.append(rows[7])
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, decoded int").repartition(5)


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_ids_and_text_equal_those_of_the_library(docs):
    own = library("byte_bpe_50k.json")
    text = bpe.tokenizer_text("byte_bpe_50k.json")
    rows = bpe.decode(bpe.encode(docs, text), text).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(texts) + 1
    for r in rows:
        expected = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected, texts[r.doc_id]
        assert r.decoded == own.decode(expected, skip_special_tokens=False)


def test_decoding_broken_and_missing_ids(spark):
    text = bpe.tokenizer_text("byte_bpe_50k.json")
    own = library("byte_bpe_50k.json")
    half = own.encode("\U0001f600 ok").ids[1:]
    rows = bpe.decode(spark.createDataFrame([(half,), (None,), ([],)], "ids array<int>"), text).collect()
    assert {str(r.ids): r.decoded for r in rows} == {
        str(half): own.decode(half, skip_special_tokens=False), "None": None, "[]": ""
    }


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, docs, tmp_path, bits):
    own = library("word_bpe_49k.json")
    path = str(tmp_path / "ids")
    token_files.write_ids(docs, bpe.tokenizer_text("word_bpe_49k.json"), path, bits=bits)
    rows = sorted(token_files.read_ids(spark, path).collect(), key=lambda r: (r.file, r.first))
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        expected = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == expected, texts[r.doc_id]


def test_jobs_over_a_table(spark, tmp_path, docs):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    own = library("byte_bpe_50k.json")
    for r in bpe.token_digests(spark, str(tmp_path)).collect():
        ids = own.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    own, start = library("word_bpe_49k.json"), 0
    rows = token_files.token_file_index(spark, str(tmp_path)).collect()
    for r in sorted(rows, key=lambda r: r.start):
        ids = [*own.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(spark, docs, tmp_path):
    docs.where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert bpe.token_digests(spark, str(tmp_path)).collect() == []
    assert token_files.token_file_index(spark, str(tmp_path)).collect() == []
