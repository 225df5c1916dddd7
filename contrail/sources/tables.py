"""Reading the input tables of a run.

A run reads Parquet tables from one folder, one ``<name>.parquet`` per table:
``landed_flights`` (the landed CSV lines with ``source_file`` and
``file_modified``), ``quality_rules``, ``landing_files``, ``archives``,
``fetch_attempts``, ``ingestion_events``, ``refresh_events`` and
``run_summary``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_optional(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The table, or None when it is missing or unreadable."""
    try:
        df = read_table(spark, tables_dir, name)
        df.schema  # resolves the files now, so a missing table fails here
        return df
    except Exception:
        return None
