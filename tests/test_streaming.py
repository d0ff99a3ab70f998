"""Streaming queries against their reference SQL, restarts from a checkpoint and malformed messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from viewlens import schemas
from viewlens.plans import reference_sql
from viewlens.sources import load
from viewlens.sources.topics import archive_topic, kafka_options, replay_topic
from viewlens.streaming import counts as C
from viewlens.streaming import jobs
from viewlens.streaming.events import bad_records, parse_view_events


def _records(spark, payloads):
    rows = [(None, p, "viewing", 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.VIEW_STREAM)


def test_malformed_messages_parse_to_nulls_and_are_quarantined(spark):
    # Made-up payloads: a clean one, one with too few fields, a non-numeric station, a non-ASCII program code,
    # an empty station and a zero-padded household.
    payloads = [
        b"d1,20260105,93000,11187,EP1,42",
        b"d2,20260105,93000",
        b"d3,20260105,93000,N/A,EP3,7",
        "d4,20260105,93000,5,EPé,8".encode(),
        b"d5,20260105,93000,,EP5,9",
        b"d6,20260105,93000,12,EP6,0000000647,extra",
    ]
    parsed = {r.offset: r for r in parse_view_events(_records(spark, payloads)).collect()}
    assert parsed[0].household_id == 42 and parsed[0].event_time == 93000
    assert parsed[1].station_num is None and parsed[1].household_id is None
    assert parsed[2].station_num is None and parsed[2].household_id == 7
    assert parsed[3].prog_code == "EPé"
    assert parsed[4].station_num is None
    assert parsed[5].household_id == 647
    reasons = {r.offset: r.reason for r in bad_records(_records(spark, payloads)).collect()}
    assert reasons == {1: "too_few_fields", 2: "bad_number", 3: "non_ascii", 4: "missing_field"}


def test_running_counts_resume_after_a_stop(spark, small_dir, tmp_path):
    """Half the topic, stop, the rest with the same checkpoint: the final counts equal a batch count."""
    records = load(spark, small_dir, "view_stream")
    first = records.where(F.col("offset") % 2 == 0)
    second = records.where(F.col("offset") % 2 == 1)
    topic = str(tmp_path / "topic")
    archive_topic(first, topic + "/part=a")
    segments = spark.createDataFrame(
        parse_view_events(records).where(F.col("household_id").isNotNull())
        .select("household_id").distinct().withColumn("cluster", (F.col("household_id") % 3).cast("int"))
        .collect()
    )
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        stream = spark.readStream.schema(schemas.VIEW_STREAM).option("maxFilesPerTrigger", 1).parquet(topic)
        matched = C.attach_segments(parse_view_events(stream.select(*schemas.VIEW_STREAM.fieldNames())), segments)
        jobs.start_station_lift(matched, out, checkpoint, available_now=True).awaitTermination()

    run()
    archive_topic(second, topic + "/part=b")
    run()
    expected = C.running_counts(C.attach_segments(parse_view_events(records), segments))
    got = jobs.latest_snapshot(spark, out + "/counts")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_replay_respects_the_batch_limit(spark, small_dir, tmp_path):
    folder = archive_topic(load(spark, small_dir, "view_stream"), str(tmp_path / "topic"), max_records=100)
    sizes = []
    query = (
        replay_topic(spark, folder)
        .writeStream.foreachBatch(lambda df, _: sizes.append(df.count()))
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sum(sizes) == load(spark, small_dir, "view_stream").count()
    assert max(sizes) <= 100 and len(sizes) > 1


def test_kafka_options_read_from_the_earliest_offset_with_a_limit():
    options = kafka_options("broker:9092", "viewing")
    assert options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "50000"
    assert options["failOnDataLoss"] == "false"


def test_every_result_is_kept_and_a_held_one_survives_later_batches(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    write = lambda batch_id: jobs.write_batch(spark.createDataFrame([(batch_id,)], "value int"), path, batch_id)
    for batch_id in range(-1, 11):
        write(batch_id)
    held = jobs.latest_snapshot(spark, path)
    write(11)
    (tmp_path / "snapshots" / "batch_id=12").mkdir()  # a batch that has not been committed
    assert [r.value for r in held.collect()] == [10]
    assert [r.value for r in jobs.latest_snapshot(spark, path).collect()] == [11]
    assert sorted(r.value for r in jobs.all_batches(spark, path).collect()) == list(range(-1, 12))


def test_results_before_any_message_matched(spark, small_dir, tmp_path):
    events = parse_view_events(load(spark, small_dir, "view_stream").where("false"))
    events.write.parquet(str(tmp_path / "events"))
    stream = spark.readStream.schema(events.schema).parquet(str(tmp_path / "events"))
    table = spark.createDataFrame([], "household_id bigint, cluster int")
    matched, out = C.attach_segments(stream, table), str(tmp_path / "out")
    jobs.start_station_lift(matched, f"{out}/lift", f"{out}/c1", available_now=True).awaitTermination()
    jobs.start_batch_counts(matched, f"{out}/cube", f"{out}/c2", available_now=True).awaitTermination()
    jobs.start_station_counts(stream, f"{out}/live", f"{out}/c3", available_now=True).awaitTermination()
    assert jobs.latest_snapshot(spark, f"{out}/lift/counts").count() == 0
    assert jobs.latest_snapshot(spark, f"{out}/lift/lift").count() == 0
    assert [tuple(r) for r in jobs.latest_snapshot(spark, f"{out}/lift/summary").collect()] == [(0, 0, 0)]
    assert C.summed_batch_counts(jobs.all_batches(spark, f"{out}/cube")).count() == 1
    assert jobs.top_live_stations(spark, f"{out}/live").count() == 0


def test_small_states_have_few_parts_whatever_the_session_uses(spark, small_dir, tmp_path):
    topic = archive_topic(load(spark, small_dir, "view_stream"), str(tmp_path / "topic"))
    segments = spark.createDataFrame([(1, 0)], "household_id bigint, cluster int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        matched = C.attach_segments(parse_view_events(replay_topic(spark, topic)), segments)
        query = jobs.start_station_lift(matched, str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [s["numShufflePartitions"] for s in query.lastProgress["stateOperators"]] == [jobs.SMALL_STATE_PARTS]


def test_archived_topic_has_no_small_rests(spark, tmp_path):
    fields = "CAST(NULL AS BINARY) key, CAST(CAST(id AS STRING) AS BINARY) value, 'views' topic, 0 partition, id offset, now() timestamp, 0 timestampType"
    folder = archive_topic(spark.range(60_000).selectExpr(*fields.split(", ")), str(tmp_path / "topic"), max_records=3000)
    sizes = [r["count"] for r in spark.read.parquet(folder).groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) <= 3000 and len(sizes) <= 24
