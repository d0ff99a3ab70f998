"""Jobs: each reads the inputs from a folder of tables, runs the operators and returns (and, where the job keeps
its output, writes) the result.

Every job takes ``(spark, folder)``: ``folder`` holds the inputs as Parquet tables named after the datasets
(``airings.parquet``, ``viewing.parquet``, ...). Reference SQL beside a job states independently what some of
its results must be; the tests run it with DuckDB over the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the jobs under ``name``.sql."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reference SQL files stored beside the jobs."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
