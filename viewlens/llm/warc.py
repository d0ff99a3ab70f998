"""Web archives with each payload stored once: further copies become revisit records that refer to the original.

Only headers (page, size and digest) are shuffled to find the repeated payloads. Each page then learns which record
holds its payload, and is written as a full response, or as a revisit with fresh headers and no payload. Reading
gives back every record; ``resolve`` joins revisits to the responses that they refer to.

Spark's text writer and binary reader move the bytes, so archives can lie in any store that Spark reaches, and tasks
that are run again leave no half-written or double files.

Defined results: a NULL html is an empty payload; payloads below the size limit are always responses; of equal
payloads the one with the largest page_id is the response, and so are repeated rows of that page; a NULL page_id
never becomes an original; an empty table gives archives without records; other columns are not read.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.tables import read
from viewlens.session import run_folder

END = "\r\n\r\n"
RECORD = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, "
    "payload binary"
)


def originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """For each payload that several pages hold: its digest, and the largest page_id with it."""
    headers = pages.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    groups = headers.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
    return groups.where("original > least").select("digest", "original")


def _record(page: Column, url: Column, kind: Column, original: Column, digest: Column, size: Column, html: Column):
    lines = lambda *parts: F.concat_ws("\r\n", *parts)
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    http = F.concat(
        lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), field("Content-Length", size)),
        F.lit(END),
    )
    block = F.concat(http, F.when(kind == "response", html).otherwise(""))
    head = lines(
        F.lit("WARC/1.1"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # A header is one line, so white space within an address is written as %20.
        field("WARC-Target-URI", F.regexp_replace(F.coalesce(url, F.lit("")), r"\s", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(kind == "revisit", F.concat(F.lit("WARC-Refers-To: <urn:page:"), original.cast("string"), F.lit(">"))),
        F.when(
            kind == "revisit",
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(http) + F.when(kind == "response", size).otherwise(0)),
    )
    return F.concat(head, F.lit(END), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Writes a record for every page to gzipped WARC files in the folder ``path``."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"))
    pages = pages.withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    joined = pages.join(originals(pages, least_bytes), "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.col("original").isNotNull())
    kind = F.when(revisit & (F.col("bytes") >= least_bytes), "revisit").otherwise("response")
    record = _record(*map(F.col, ("page_id", "url")), kind, *map(F.col, ("original", "digest", "bytes", "html")))
    joined.select(record).write.option("lineSep", END).option("compression", "gzip").option(
        "zlib.compress.level", "BEST_SPEED"
    ).text(path)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def records(content: bytes, piece: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of every record of a gzipped archive, unpacked piece by piece."""
    unpack, held, at, start = zlib.decompressobj(31), bytearray(), 0, 0

    def more() -> bool:
        nonlocal at, start, unpack
        if at >= len(content) and not unpack.unconsumed_tail:
            return False
        del held[:start]
        start = 0
        source = unpack.unconsumed_tail or content[at : at + piece]
        at += 0 if unpack.unconsumed_tail else len(source)
        held.extend(unpack.decompress(source, 4 * piece))
        if unpack.eof and (unpack.unused_data or at < len(content)):
            at -= len(unpack.unused_data)
            unpack = zlib.decompressobj(31)
        return True

    while True:
        while (end := held.find(b"\r\n\r\n", start)) < 0:
            if not more():
                if held[start:].strip():
                    raise ValueError("the archive ends within a record")
                return
        fields = _fields(bytes(held[start:end]))
        head, size = end + 4 - start, int(fields["Content-Length"])
        while len(held) < start + head + size + 4:
            if not more():
                raise ValueError("the archive ends within a record")
        yield fields, bytes(held[start + head : start + head + size])
        start += head + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``. The payload of a revisit is NULL; a response's digest is checked."""

    def row(fields: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
        return (
            page("WARC-Record-ID"), fields["WARC-Target-URI"], kind, page("WARC-Refers-To"), digest,
            int(_fields(http)["Content-Length"]), payload if kind == "response" else None,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names
        )
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, block in records(content.as_py()):
                    rows.append(row(fields, block))
                    size += len(block)
                    if size > 8 << 20:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def resolve(archived: DataFrame) -> DataFrame:
    """The records with the payload of every revisit filled in from the response that it refers to."""
    found = archived.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload").alias("original_payload")
    ).dropDuplicates(["refers_to"])
    joined = archived.join(found, "refers_to", "left")
    return joined.withColumn("payload", F.coalesce("payload", "original_payload")).select(archived.columns)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as archives, reads the archives back, and returns each page's record without its payload."""
    path = run_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
