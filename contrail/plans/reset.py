"""Full reset: every table built anew from the landing tree alone.

Use it when stored tables can no longer be trusted, or when the way rows are
read has changed. It needs room for a second copy of the lake while it runs.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.quality import Rule
from contrail.plans import refresh
from contrail.plans.lake import GENERATIONS, MONTH, Lake, append_rows, current_silver, exists, read_partitioned, \
    stored_versions
from contrail.streaming import bronze as bronze_stream


class NothingLanded(RuntimeError):
    """The landing tree gave no rows, so the tables were left as they are."""


def reset_lake(spark: SparkSession, landing_root: str, lake: Lake, rules: list[Rule],
               max_files_per_trigger: int | None = None) -> Lake:
    """Read the landing tree from its first file into a new generation of ``lake`` and return that.

    Nothing stored is read but approved layouts. Readers keep the present
    tables until the new ones are whole; a reset that fails, or that finds no
    rows, changes nothing for them. Logs and report history go on. File
    versions that were replaced in place exist no more in the tree, so the new
    Bronze lacks them.
    """
    if not exists(spark, landing_root) or bronze_stream.landed_files(spark, landing_root).isEmpty():
        raise NothingLanded(f"no CSV files below {landing_root}")
    fresh = replace(lake, generation=datetime.now(timezone.utc).strftime("g%Y%m%dT%H%M%S%f"))
    refresh.run_refresh(spark, landing_root, fresh, rules, max_files_per_trigger=max_files_per_trigger)
    if stored_versions(spark, fresh, "bronze").isEmpty():
        raise NothingLanded(f"no rows below {landing_root}")
    append_rows(spark.createDataFrame([(fresh.generation,)], "generation string"), lake.ops(GENERATIONS))
    return fresh


def rows_by_month(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per ingest month: Bronze rows of all versions, and the Silver rows that readers see.

    Counts come from the record of writes; no flights are read.
    """
    bronze = stored_versions(spark, lake, "bronze")
    rebuilds = read_partitioned(spark, lake.ops(refresh.SILVER_REBUILDS), refresh.REBUILDS_SCHEMA)
    counts = bronze.groupBy(*MONTH).agg(F.sum("row_count").alias("bronze_rows"))
    for table in ("clean", "rejected"):
        seen = current_silver(stored_versions(spark, lake, table), bronze, rebuilds)
        counts = counts.join(seen.groupBy(*MONTH).agg(F.sum("row_count").alias(f"{table}_rows")), MONTH, "left")
    return counts.na.fill(0, ["clean_rows", "rejected_rows"])


def compare_reset(spark: SparkSession, before: Lake, after: Lake) -> DataFrame:
    """What each ingest month held before a reset and what it holds after; 0 where it has no rows."""
    held = rows_by_month(spark, before).select(*MONTH, F.col("bronze_rows").alias("bronze_before"))
    holds = rows_by_month(spark, after).withColumnRenamed("bronze_rows", "bronze_after")
    return (held.join(holds, MONTH, "full").na.fill(0)
            .select(*MONTH, "bronze_before", "bronze_after", "clean_rows", "rejected_rows"))
