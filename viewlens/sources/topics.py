"""The viewing topic as a stream: live from Kafka, or replayed from an archive of its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens import schemas

# Records per micro-batch the viewing jobs are sized for.
MAX_RECORDS_PER_BATCH = 50_000


def kafka_options(servers: str, topic: str, max_offsets: int = MAX_RECORDS_PER_BATCH) -> dict[str, str]:
    """Reader options for the viewing topic: from the earliest offset, rate-limited, tolerant of lost offsets."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_offsets),
        "failOnDataLoss": "false",
    }


def read_kafka_topic(
    spark: SparkSession, servers: str, topic: str, max_offsets: int = MAX_RECORDS_PER_BATCH
) -> DataFrame:
    """The live topic; needs the Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_options(servers, topic, max_offsets).items():
        reader = reader.option(key, value)
    return reader.load()


def archive_topic(records: DataFrame, folder: str, max_records: int = MAX_RECORDS_PER_BATCH) -> str:
    """Writes topic records (the Kafka source's columns) as Parquet files of at most ``max_records`` records.

    Records are range-partitioned on (partition, offset), so each file holds a contiguous stretch of offsets. Ranges follow
    from a sample and differ in size. They are made a little smaller than the limit, as ``maxRecordsPerFile`` would cut a
    larger one into a full file and a small rest, and each file costs a micro-batch. The file source replays files oldest
    first, which need not be offset order; the jobs built on the replay count messages, so their results do not depend
    on it. Returns ``folder``.
    """
    ranges = max(1, -(-records.count() * 10 // (max_records * 9)))
    conf, name = records.sparkSession.conf, "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = conf.get(name)
    conf.set(name, "1000")
    try:
        (
            records.select(*schemas.VIEW_STREAM.fieldNames())
            .repartitionByRange(ranges, "partition", "offset")
            .sortWithinPartitions("partition", "offset")
            .write.mode("overwrite")
            .option("maxRecordsPerFile", max_records)
            .parquet(folder)
        )
    finally:
        conf.set(name, before)
    return folder


def replay_topic(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stored topic records (a Parquet file or a folder of them) as a stream.

    ``files_per_batch`` limits a micro-batch to so many files, so a topic archived by ``archive_topic`` keeps its
    limit of records; None sets no limit. The path is given as a pattern because the file stream takes a plain one to be a folder.
    """
    reader = spark.readStream.schema(schemas.VIEW_STREAM)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.parquet(f"{parent}/{{{name}}}").select(*schemas.VIEW_STREAM.fieldNames())


def payload_text(value: str = "value"):
    """The message payload read as UTF-8 text."""
    return F.col(value).cast("string")
