"""Readers and writers for the set-top-box inputs and the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewlens import schemas

# How each input arrives as raw text: field separator and whether a header line comes first.
TEXT_LAYOUTS = {
    "airings": {"sep": "|", "header": False},
    "households": {"sep": "|", "header": False},
    "viewing": {"sep": ",", "header": True},
    "station_views": {"sep": ",", "header": True},
}


def declared_schema(name: str) -> StructType:
    """The declared layout of a named input; an unknown name is an error."""
    try:
        return schemas.DATASETS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; known: {', '.join(sorted(schemas.DATASETS))}") from None


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet scan. With a schema, the declared columns are read (and checked) instead of inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = "|", header: bool = False
) -> DataFrame:
    """Scan of delimited text bound to a declared schema by position.

    The default permissive mode turns a malformed field into NULL instead of failing the scan.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .csv(path)
    )


def read_dataset(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a named input with its declared layout.

    ``fmt`` is ``"parquet"`` for typed tables or ``"text"`` for the raw delimited files the name arrives as.
    """
    schema = declared_schema(name)
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    if fmt == "text":
        if name not in TEXT_LAYOUTS:
            raise ValueError(f"dataset {name!r} does not arrive as delimited text")
        layout = TEXT_LAYOUTS[name]
        return read_delimited(spark, path, schema, sep=layout["sep"], header=layout["header"])
    raise ValueError(f"unknown format {fmt!r}")


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named input from a folder of Parquet tables, read with its declared layout."""
    return read_dataset(spark, name, table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes a Parquet table and returns a fresh scan of it.

    Reading the written files back cuts the lineage: later steps start from the table, and a lost executor only
    costs the scan, not a recomputation of everything before it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_delimited(
    df: DataFrame, path: str, sep: str = "|", header: bool = False, compression: str = "none"
) -> None:
    """Writes delimited text: one line per row, NULL and empty text as an empty field, spaces kept."""
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("compression", compression)
        .csv(path)
    )
