"""Viewing messages: typed fields from the CSV payload, and the reason a message cannot be read cleanly.

Both work on a batch or a streaming DataFrame with the Kafka source's columns; every expression is a built-in,
so a malformed message yields NULL fields (or a quarantine reason) instead of stopping the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.codes import ONLY_DIGITS, digits_or_null, signed_or_null
from viewlens.sources.topics import payload_text

# Payload fields (1-based) that must be numbers when present: event_date, event_time, station_num, household_id.
NUMERIC_FIELDS = (2, 3, 4, 6)


def _fields(value: str = "value") -> Column:
    return F.split(payload_text(value), ",")


def _field(i: int) -> Column:
    """The i-th payload field (1-based), NULL when missing or empty."""
    return F.nullif(F.get(_fields(), i - 1), F.lit(""))


def parse_view_events(records: DataFrame, *also: str) -> DataFrame:
    """(partition, offset, device_id, event_date, event_time, station_num, prog_code, household_id) per record.

    Fields beyond six are ignored, missing ones are NULL. Dates and times are optionally signed integers, the
    station and household are digits only (a zero-padded household reads as its number); anything else is NULL.
    Columns named in ``also`` are passed on.
    """
    return records.select(
        "partition",
        "offset",
        _field(1).alias("device_id"),
        signed_or_null(_field(2), "int").alias("event_date"),
        signed_or_null(_field(3), "int").alias("event_time"),
        digits_or_null(_field(4), "int").alias("station_num"),
        _field(5).alias("prog_code"),
        digits_or_null(_field(6), "bigint").alias("household_id"),
        *also,
    )


def bad_record_reason(value: str = "value") -> Column:
    """The first reason a payload cannot be read cleanly, or NULL.

    'non_ascii' (a byte above 127), 'too_few_fields' (under six), 'bad_number' (a numeric field present but not
    all ASCII digits), 'missing_field' (one of the first six fields empty).
    """
    fields = _fields(value)
    ascii_only = F.hex(F.col(value)).rlike(r"^([0-7][0-9A-F])*\z")
    bad_number = F.lit(False)
    for i in NUMERIC_FIELDS:
        piece = F.get(fields, i - 1)
        bad_number = bad_number | ((piece != F.lit("")) & ~piece.rlike(ONLY_DIGITS))
    missing = F.lit(False)
    for i in range(1, 7):
        missing = missing | (F.get(fields, i - 1) == F.lit(""))
    return (
        F.when(~ascii_only, F.lit("non_ascii"))
        .when(F.size(fields) < 6, F.lit("too_few_fields"))
        .when(bad_number, F.lit("bad_number"))
        .when(missing, F.lit("missing_field"))
    )


def bad_records(records: DataFrame) -> DataFrame:
    """(partition, offset, value_text, reason) for every record that cannot be read cleanly."""
    return records.select(
        "partition", "offset", payload_text().alias("value_text"), bad_record_reason().alias("reason")
    ).where(F.col("reason").isNotNull())
