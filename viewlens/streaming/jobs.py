"""Streaming queries over the viewing topic and their sinks.

Every query keeps its progress (and, for aggregations, its state) in a checkpoint folder, so stopping and
starting it again with the same folder neither loses nor double counts a message. ``foreachBatch`` sinks are
at-least-once, so every write is keyed by the batch id in overwrite mode and a retried batch replaces its own
output: per-batch results go to ``batch_id=N`` folders, and so do full snapshots, of which the newest complete one is read. ``available_now`` processes what the source holds and stops (for replays and
backfills); otherwise a processing-time trigger runs every ``trigger_seconds``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlens.streaming import counts as C

# Seconds between micro-batches of a live stream.
TRIGGER_SECONDS = 10
# Parts of a state that holds only segments x stations. Each part is committed on its own in every micro-batch.
SMALL_STATE_PARTS = 4


def _start(writer, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def append_to_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Appends every row of the stream to a Parquet table; the file sink commits each batch exactly once."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer.option("path", path), available_now, trigger_seconds)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's result under ``path``/batch_id=N, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result under ``path``. Only its own folder is read, so later batches do not disturb it."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    newest = max(int(file.getPath().getParent().getName().removeprefix("batch_id=")) for file in files)
    return spark.read.parquet(f"{path}/batch_id={newest}")


def drop_older(spark: SparkSession, written: list[str], keep: int = 3) -> None:
    """Removes all but the newest ``keep`` of the folders that a running query has ``written`` itself.

    A few stay, so that a reader that has just found the newest one can finish.
    """
    while len(written) > keep:
        path = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def all_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every per-batch result written under ``path`` by ``write_batch``."""
    return spark.read.parquet(path).drop("batch_id")


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS,
    parts: int | None = None,
) -> StreamingQuery:
    """Runs ``handle(batch, batch_id)`` for each micro-batch.

    A new query first runs it for a batch without rows, numbered -1, so that results can be read before any message has
    come. ``parts`` is the number of shuffle partitions, and so of parts of the state, that a new query starts with; by
    default it is the session's.
    """
    spark = stream.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        handle(spark.createDataFrame([], stream.schema), -1)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(output_mode)
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(parts or before))
    try:
        return _start(writer, available_now, trigger_seconds)  # the query keeps a copy of the session's settings
    finally:
        spark.conf.set(name, before)


def start_batch_counts(matched: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Each micro-batch's cube counts of matched messages to ``out``/batch_id=N."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(C.batch_counts(batch), out, batch_id)

    return for_each_batch(matched, handle, checkpoint, **trigger)


def start_station_lift(
    matched: DataFrame, out: str, checkpoint: str, n: int = 7, subset: str = "3rds", **trigger
) -> StreamingQuery:
    """Keeps running counts per (segment, station) in the state store; after every micro-batch writes the counts
    snapshot, the summary and the ranking to ``out``/counts, ``out``/summary and ``out``/lift.

    A micro-batch without matched messages changes nothing and writes nothing. All rankings stay. Of counts and
    summaries, which hold everything so far, only the last few do.
    """
    written, known = {"counts": [], "summary": []}, [0]

    def handle(snapshot: DataFrame, batch_id: int) -> None:
        snapshot.persist()
        try:
            views = snapshot.agg(F.sum("views")).first()[0] or 0
            if batch_id >= 0 and views == known[0]:
                return
            known[0] = views
            write_batch(snapshot, f"{out}/counts", batch_id)
            write_batch(C.running_summary(snapshot), f"{out}/summary", batch_id)
            write_batch(C.cumulative_lift(snapshot, n=n, subset=subset), f"{out}/lift", batch_id)
        finally:
            snapshot.unpersist()
        for name, folders in written.items():
            folders.append(f"{out}/{name}/batch_id={batch_id}")
            drop_older(snapshot.sparkSession, folders)

    return for_each_batch(
        C.running_counts(matched), handle, checkpoint, output_mode="complete", parts=SMALL_STATE_PARTS, **trigger
    )


def start_station_counts(events: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keeps the running views per station as a table: each micro-batch writes the full snapshot."""
    counts = events.groupBy("station_num").agg(F.count(F.lit(1)).alias("views"))

    def handle(snapshot: DataFrame, batch_id: int) -> None:
        write_batch(snapshot, out, batch_id)

    return for_each_batch(counts, handle, checkpoint, output_mode="complete", parts=SMALL_STATE_PARTS, **trigger)


# The top-ten question asked of the running station table.
TOP_STATIONS_SQL = """
SELECT station_num, views, rank FROM (
  SELECT station_num, views,
    row_number() OVER (ORDER BY views DESC, station_num ASC NULLS LAST) AS rank
  FROM {table}
) WHERE rank <= {n}
"""


def top_live_stations(spark: SparkSession, table_path: str, n: int = 10, view: str = "live_station_counts"):
    """Answers the top-``n`` stations by a SQL query over the latest snapshot of the running station table."""
    latest_snapshot(spark, table_path).createOrReplaceTempView(view)
    return spark.sql(TOP_STATIONS_SQL.format(table=view, n=int(n)))


def run_for(query: StreamingQuery, seconds: float) -> bool:
    """Lets a running query work for at most ``seconds``, then stops it; True if it had finished by itself.

    Progress is in the checkpoint, so a later start with the same folder resumes where this run stopped.
    """
    finished = bool(query.awaitTermination(seconds))
    if not finished:
        query.stop()
    return finished
