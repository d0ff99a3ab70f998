"""The corpus pipeline on made-up documents: copies, repeated lines, benchmark passages and missing values."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from viewlens.llm.tables import BATCH_BYTES, store_in_small_batches

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _run(spark, folder, docs, benchmark):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}


def test_all_stages(spark, tmp_path, small_dir):
    clean = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang = 'en'").orderBy("doc_id").collect()
    words = [w for r in clean for w in (r.text or "").split()]
    rng = random.Random(2)
    prose = lambda n: " ".join(" ".join(words[i : i + 12]) for i in (rng.randrange(len(words) - 12) for _ in range(n)))
    docs = [(i, prose(12)) for i in range(40)]
    item = prose(3)
    docs += [(100, docs[3][1]), (101, docs[4][1] + " more"), (102, prose(6) + " " + item + " " + prose(6))]
    docs += [(103, None), (104, ""), (105, "too short"), (106, "spam " * 200), (None, prose(12))]
    found = _run(spark, str(tmp_path), docs, [(1, item), (2, None)])
    assert not {100, 101, 102, 103, 104, 105, 106} & found.keys()
    kept = found.keys() & set(range(40))
    assert len(kept) >= 30
    for i in kept:
        assert found[i].n_tokens == len(found[i].ids) > 0 and found[i].text == dict(docs)[i]


def test_no_documents(spark, tmp_path):
    assert _run(spark, str(tmp_path), [], [(1, "an item of the benchmark")]) == {}


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('text ', 1000) AS text")
    found = [r["size"] for r in store_in_small_batches(texts.mapInArrow(sizes, "size bigint"), "sizes").collect()]
    assert len(found) > 1 and max(found) < 1.1 * BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
