"""Materializing and refreshing the Gold tables.

``materialize_sql`` runs Gold definitions in the caller's order and stores the
results; a later definition reads the stored output of an earlier one.
``redefine_gold`` rebuilds what an edited definition reaches.
``refresh_gold`` recomputes only the data months a change touched and records them, so readers take those months from the new
refresh only; the trend table, which looks across months, is rebuilt whole.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import gold
from contrail.plans.lake import GOLD_PARTITIONS, Lake, append_rows, current_gold, exists, read_partitioned, \
    write_partitions

REFRESH_LOG = "gold_refreshes"


def new_refresh_id() -> str:
    return "g" + datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:6]


def store_months(df: DataFrame, path: str, refresh_id: str) -> None:
    """Write rows partitioned by year and month under a new refresh id."""
    # Rows of one month are brought together first, or every task would write a file for every month.
    together = df.hint("rebalance", F.col("year"), F.col("month"))
    write_partitions(together.withColumn("refresh", F.lit(refresh_id)), path, GOLD_PARTITIONS)


def read_gold(spark: SparkSession, lake: Lake, name: str, columns: list[str] | None = None,
              schema=None) -> DataFrame | None:
    """A stored Gold table as readers see it, or None when it is missing.

    A table that holds no rows yet reads as empty when its ``schema`` is given.
    """
    table = read_partitioned(spark, lake.gold(name))
    if table is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    refreshes = read_partitioned(spark, lake.ops(REFRESH_LOG))
    if refreshes is not None:
        refreshes = refreshes.where(F.col("table_name") == name)
    rows = current_gold(table, refreshes)
    if name == "monthly_trend":
        newest = table.agg(F.max("refresh").alias("refresh"))
        rows = table.join(F.broadcast(newest), "refresh", "left_semi")
    rows = rows.drop("refresh")
    return rows.select(*columns) if columns else rows


def materialize_sql(spark: SparkSession, definitions: dict[str, str], clean: DataFrame, lake: Lake,
                    refresh_id: str | None = None) -> DataFrame:
    """Store each definition's result over ``{clean}``, in order; returns row counts.

    A definition may name another table as ``{<name>}``; it then reads the
    stored table, so that table is defined earlier or was stored before.
    """
    refresh_id = refresh_id or new_refresh_id()
    counts = []
    stored_schemas = {}
    for name, text in definitions.items():
        frames = {"clean": clean}
        for other in set(re.findall(r"\{(\w+)\}", text)) - {"clean"}:
            frames[other] = read_gold(spark, lake, other, schema=stored_schemas.get(other))
        result = gold.run_definition(text, **frames)
        store_months(result, lake.gold(name), refresh_id)
        stored_schemas[name] = result.schema
        stored = read_gold(spark, lake, name, result.columns, result.schema)
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_gold(spark: SparkSession, clean: DataFrame, lake: Lake) -> DataFrame:
    """Full build of all eight Gold tables from the packaged definitions."""
    return materialize_sql(spark, gold.read_definitions(), clean, lake)


def redefine_gold(spark: SparkSession, old: dict[str, str], new: dict[str, str], clean: DataFrame, lake: Lake,
                  refresh_id: str | None = None) -> DataFrame:
    """Store anew the tables whose definition changed and all that read them; row counts of those.

    Months that a table held before are recorded as refreshed, so a month that
    the new definition leaves empty reads as empty. Other tables stay as they are.
    """
    refresh_id = refresh_id or new_refresh_id()
    changed = gold.changed_definitions(old, new)
    for name in changed:
        held = read_partitioned(spark, lake.gold(name))
        if held is not None:
            append_rows(held.select(F.lit(name).alias("table_name"), "year", "month",
                                    F.lit(refresh_id).alias("refresh")).distinct(), lake.ops(REFRESH_LOG))
    return materialize_sql(spark, changed, clean, lake, refresh_id)


def refresh_months(scored_versions: DataFrame, changed: DataFrame) -> DataFrame:
    """Data months to recompute: months of clean rows in any version of a changed ingest month.

    ``scored_versions`` is scored Bronze (every version); ``changed`` lists
    ``ingest_year, ingest_month``.
    """
    rows = scored_versions.join(F.broadcast(changed), ["ingest_year", "ingest_month"], "left_semi")
    return (rows.where(F.col("rejection_reason").isNull())
            .select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .distinct())


def refresh_gold(spark: SparkSession, clean: DataFrame, months: DataFrame, lake: Lake) -> str:
    """Recompute the given data months of the seven monthly tables, then the trend.

    Each month is recorded as refreshed, so a month left without rows reads as
    empty. Returns the refresh id.
    """
    refresh_id = new_refresh_id()
    months = months.select("year", "month").distinct()
    in_months = clean.join(F.broadcast(months), [clean["year"].eqNullSafe(months["year"]),
                                                 clean["month"].eqNullSafe(months["month"])], "left_semi")
    for name in gold.MONTHLY_TABLES:
        store_months(gold.BUILDERS[name](in_months), lake.gold(name), refresh_id)
        append_rows(months.select(F.lit(name).alias("table_name"), "year", "month",
                                  F.lit(refresh_id).alias("refresh")), lake.ops(REFRESH_LOG))
    kpi_shape = gold.airline_monthly_kpi(clean.limit(0))
    kpi = read_gold(spark, lake, "airline_monthly_kpi", kpi_shape.columns, kpi_shape.schema)
    store_months(gold.monthly_trend(kpi), lake.gold("monthly_trend"), refresh_id)
    return refresh_id


def refreshed_months(spark: SparkSession, lake: Lake, refresh_id: str | None) -> DataFrame:
    """Data months that a refresh recomputed (none without a refresh)."""
    log = read_partitioned(spark, lake.ops(REFRESH_LOG))
    if log is None or refresh_id is None:
        return spark.createDataFrame([], "year int, month int")
    return log.where(F.col("refresh") == refresh_id).select("year", "month").distinct()


def gold_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame | None]:
    """Every Gold table as readers see it (None when missing or unreadable)."""
    tables = {}
    for name in gold.GOLD_TABLES:
        try:
            tables[name] = read_gold(spark, lake, name) if exists(spark, lake.gold(name)) else None
        except Exception:
            tables[name] = None
    return tables
