"""Scans and sinks: declared-layout readers for Parquet and delimited text, table writers and the viewing topic."""

from viewlens.sources.tables import (
    declared_schema,
    load,
    read_dataset,
    read_delimited,
    read_parquet,
    table_path,
    write_delimited,
    write_table,
)

__all__ = [
    "declared_schema",
    "load",
    "read_dataset",
    "read_delimited",
    "read_parquet",
    "table_path",
    "write_delimited",
    "write_table",
]
