"""Archives: every page comes back, each repeated payload is stored once, revisits resolve to the same bytes."""

from __future__ import annotations

import hashlib

from viewlens.llm import warc

LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
ROWS = [
    (1, "http://a/", LONG, "x"), (5, "http://a/ b", LONG, "x"), (9, None, LONG, None), (2, "http://b/", "short", "y"),
    (3, "http://b/", "short", "y"), (4, "http://c/", None, "z"), (6, "http://c/", "", "z"), (7, "u", LONG + "!", "z"),
    (9, None, LONG, None), (None, "n", LONG, "x"), (8, "v", "y" * 3_000_000, "x"),
]
LAYOUT = "page_id bigint, url string, html string, digest string"


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, LAYOUT).repartition(3)
    warc.write_archives(pages, str(tmp_path / "w"))
    archived = warc.read_archives(spark, str(tmp_path / "w"))
    rows = archived.collect()
    assert len(rows) == len(ROWS)
    html = {r[0]: (r[2] or "").encode() for r in ROWS}
    for r in rows:
        assert r.payload_bytes == len(html[r.page_id])
        assert r.payload_digest == hashlib.sha1(html[r.page_id]).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", 9) if r.page_id in (1, 5, None) else ("response", None))
    assert all(bytes(r.payload) == html[r.page_id] for r in warc.resolve(archived).collect())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], LAYOUT).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archive_pages(spark, str(tmp_path)).collect() == []
