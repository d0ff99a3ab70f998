"""Declared layouts of the set-top-box inputs.

Every input arrives with a fixed, positional, nullable layout. Declaring it (instead of inferring it) keeps scans
cheap, binds CSV columns by position and makes a malformed field read as NULL rather than fail the job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _layout(spec: str) -> StructType:
    """Builds a nullable schema from ``"name type, name type, ..."``."""
    kinds = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "float": FloatType(),
        "binary": BinaryType(),
        "timestamp": TimestampType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# One broadcast of a program: pipe-delimited text without header.
AIRINGS = _layout(
    "prog_code string, title string, genre string, air_date string, air_time string, duration float"
)

# Household demographics: pipe-delimited text without header, 45 columns.
HOUSEHOLDS = _layout(
    "household_id string, household_size int, num_adults int, num_generations int, adult_range string, "
    "marital_status string, race_code string, presence_children string, num_children int, age_children string, "
    "age_range_children string, dwelling_type string, home_owner_status string, length_residence int, "
    "home_market_value string, num_vehicles int, vehicle_make string, vehicle_model string, vehicle_year int, "
    "net_worth int, income string, gender_individual string, age_individual int, education_highest string, "
    "occupation_highest string, education_1 string, occupation_1 string, age_2 int, education_2 string, "
    "occupation_2 string, age_3 int, education_3 string, occupation_3 string, age_4 int, education_4 string, "
    "occupation_4 string, age_5 int, education_5 string, occupation_5 string, polit_party_regist string, "
    "polit_party_input string, household_clusters string, insurance_groups string, financial_groups string, "
    "green_living string"
)

# Device to household and market map (Parquet).
DEVICES = _layout("device_id string, dma string, dma_code string, household_id bigint, zipcode int")

# Viewing events: comma CSV with a header line, columns bound by position.
VIEWING = _layout(
    "mso_code string, device_id string, event_date int, event_time int, station_num string, prog_code string"
)

# Household profiles prepared for segmentation (Parquet).
PROFILES = _layout(
    "household_id bigint, household_size int, num_adults int, num_generations int, length_residence int, "
    "home_market_value int, net_worth int, marital_status string, race_code string, dwelling_type string, "
    "home_owner_status string, gender_individual string, education_highest string"
)

# Viewing events carrying their household: comma CSV with a header line.
STATION_VIEWS = _layout(
    "device_id string, event_date string, event_time string, station_num int, prog_code string, "
    "household_id bigint"
)

# The viewing topic as the Kafka source exposes it.
VIEW_STREAM = _layout(
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)

# Fields of one viewing message payload, in order.
VIEW_EVENT_FIELDS = ("device_id", "event_date", "event_time", "station_num", "prog_code", "household_id")

# Profile columns that enter the household feature vector, in feature order.
PROFILE_NUMERIC = (
    "household_size",
    "num_adults",
    "num_generations",
    "length_residence",
    "home_market_value",
    "net_worth",
)
PROFILE_CATEGORICAL = (
    "marital_status",
    "race_code",
    "dwelling_type",
    "home_owner_status",
    "gender_individual",
    "education_highest",
)

DATASETS = {
    "airings": AIRINGS,
    "households": HOUSEHOLDS,
    "devices": DEVICES,
    "viewing": VIEWING,
    "profiles": PROFILES,
    "station_views": STATION_VIEWS,
    "view_stream": VIEW_STREAM,
}
