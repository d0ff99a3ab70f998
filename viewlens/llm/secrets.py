"""Secret scans with a ledger of blobs: every distinct text is scanned once per version of the rules.

A version of a file is addressed by the SHA-256 of its text. The ledger, two Parquet tables, holds which blobs were
scanned under which rules, and what was found in them. A scan reads only blobs that the ledger does not know under
the present rules, and then joins the findings back to every path that holds them, old and new.

Everything is a DataFrame expression. A match's place follows from the lengths of what lies before it: the text is
split by the pattern, and the pieces and matches are summed in order.

Defined results: a NULL text is an empty blob; paths may be NULL or repeat, each row gets its own result; equal
starts go by the order of the rules; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.tables import read
from viewlens.session import run_folder


class Rule(NamedTuple):
    """Matches of ``pattern`` count if their group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    # Possessive, and only from the start of a run of letters, so that long runs are read once.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+", 0, 1),
)
FINDING = "digest string, rules string, place int, kind string, start bigint, end bigint"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def find(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every finding in ``blobs`` (digest, text): its rule's place and kind, and its span in code points."""
    matches = [
        F.when(
            F.col("text").rlike(rule.pattern),
            F.struct(
                F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"),
                F.arrays_zip(
                    F.split("text", rule.pattern, -1).alias("gap"),
                    F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("match"),
                    F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
                ).alias("parts"),
            ),
        )
        for place, rule in enumerate(rules)
    ]
    hits = blobs.select("digest", F.explode(F.array_compact(F.array(*matches))).alias("hit"))
    parts = hits.select("digest", "hit.place", "hit.kind", "hit.least", F.posexplode("hit.parts").alias("i", "part"))
    parts = parts.where("part.match IS NOT NULL").select(
        "digest", "place", "kind", "least", "i",
        F.length("part.gap").alias("gap"), F.length("part.match").alias("size"), F.length("part.value").alias("value"),
    )
    so_far = Window.partitionBy("digest", "place").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    ends = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).where("value >= least")
    return ends.select("digest", "place", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scans the blobs of ``versions`` (path, text) that are new to the ledger; returns every path with its findings.

    ``findings`` is an array of (start, place, kind, end) in order. Findings are stored before the blobs are marked
    as scanned, so a scan that breaks off is made up for by the next one.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    text = F.coalesce("text", F.lit(""))
    paths = versions.select("path", F.sha2(text, 256).alias("digest"))
    spark.createDataFrame([], FINDING).write.mode("ignore").parquet(f"{ledger}/findings")
    spark.createDataFrame([], "digest string, rules string").write.mode("ignore").parquet(f"{ledger}/scanned")
    seen = spark.read.parquet(f"{ledger}/scanned").where(F.col("rules") == version).select("digest")
    blobs = versions.select(F.sha2(text, 256).alias("digest"), text.alias("text")).join(seen, "digest", "left_anti")
    blobs = blobs.groupBy("digest").agg(F.first("text").alias("text"))
    marked = lambda df: df.withColumn("rules", F.lit(version))
    marked(find(blobs, rules)).select("digest", "rules", "place", "kind", "start", "end").write.mode("append").parquet(
        f"{ledger}/findings"
    )
    new = paths.select("digest").distinct().join(seen, "digest", "left_anti")
    marked(new).write.mode("append").parquet(f"{ledger}/scanned")
    known = spark.read.parquet(f"{ledger}/findings").where(F.col("rules") == version)
    each = F.struct("start", "place", "kind", "end")
    known = known.groupBy("digest").agg(F.array_sort(F.collect_set(each)).alias("findings"))
    joined = paths.join(known, "digest", "left")
    none = F.array().cast("array<struct<start:bigint,place:int,kind:string,end:bigint>>")
    return joined.select("path", "digest", F.coalesce("findings", none).alias("findings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of findings by base rule, a digest of those, and all spans."""
    versions = read(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan(versions, run_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    base = F.filter("findings", lambda x: x["place"] < len(BASE_RULES))
    return found.select(
        F.col("path").alias("doc_id"),
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("findings")).alias("spans"),
    )
