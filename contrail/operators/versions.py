"""File versions of an ingest month.

A monthly file replaced in place is read again, so Bronze can hold two
versions of one ingest month, told apart by the file's modification time.
Reconciliation keeps only the newest version of each month, whole: a flight
present only in an older version disappears.

Selecting versions joins the fact rows with a per-month table. That table has
one row per distinct (ingest_year, ingest_month): keys are 4 and 2 digits, so
it can never exceed 10^6 rows and in practice holds one row per calendar month.
It is broadcast on that bound, so the fact rows are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH_KEY = ["ingest_year", "ingest_month"]
VERSION_KEY = [*MONTH_KEY, "file_modified"]


def ingestion_batches(bronze: DataFrame) -> DataFrame:
    """Row count per ingest month and file version."""
    return bronze.groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("row_count"))


def latest_versions(bronze: DataFrame) -> DataFrame:
    """The newest file_modified of each ingest month."""
    return bronze.groupBy(*MONTH_KEY).agg(F.max("file_modified").alias("file_modified"))


def keep_latest_batch(bronze: DataFrame) -> DataFrame:
    """Bronze rows of each month's newest version; repeated lines stay."""
    return (bronze.join(F.broadcast(latest_versions(bronze)), VERSION_KEY, "left_semi")
            .select(*bronze.columns))


def version_table(bronze: DataFrame) -> DataFrame:
    """One row per version: row count, whether it is kept, and versions per month.

    ``version_rank`` is 1 for the newest version of a month, 2 for the one
    before, and so on. The window runs over the small per-version aggregate.
    """
    month = Window.partitionBy(*MONTH_KEY)
    newest_first = month.orderBy(F.col("file_modified").desc())
    return (ingestion_batches(bronze)
            .withColumn("version_rank", F.row_number().over(newest_first))
            .withColumn("versions", F.count(F.lit(1)).over(month).cast("int"))
            .withColumn("kept", F.col("version_rank") == 1))


def corrected_months(bronze: DataFrame) -> DataFrame:
    """Ingest months with more than one file version."""
    return (bronze.groupBy(*MONTH_KEY)
            .agg(F.count_distinct("file_modified").alias("versions"))
            .where(F.col("versions") > 1)
            .select(*MONTH_KEY))


def version_comparison(scored_bronze: DataFrame) -> DataFrame:
    """Newest against previous version of each corrected month, per carrier.

    ``scored_bronze`` is Bronze with lower-case columns and
    ``rejection_reason`` (every version, every repeat).
    """
    # At most two rows per ingest month: bounded like latest_versions.
    versions = (version_table(scored_bronze)
                .where((F.col("versions") > 1) & (F.col("version_rank") <= 2))
                .select(*VERSION_KEY, "version_rank"))
    rows = scored_bronze.join(F.broadcast(versions), VERSION_KEY, "inner")
    is_latest = F.col("version_rank") == 1
    is_prev = F.col("version_rank") == 2
    rejected = F.col("rejection_reason").isNotNull()
    return (rows.groupBy(*MONTH_KEY, "reporting_airline").agg(
        F.count_if(is_prev).alias("prev_rows"),
        F.count_if(is_latest).alias("latest_rows"),
        F.count_if(is_prev & rejected).alias("prev_rejected"),
        F.count_if(is_latest & rejected).alias("latest_rejected"),
        F.avg(F.when(is_prev, F.col("arrdelay"))).alias("prev_avg_arr_delay"),
        F.avg(F.when(is_latest, F.col("arrdelay"))).alias("latest_avg_arr_delay"),
    ))


# Latest-version Bronze rows in DuckDB SQL over the landed_flights table: an
# independent statement the tests compare Spark jobs with. It ends with an
# open WITH list so a query can append its own steps.
LATEST_BRONZE_DUCKDB_SQL = r"""
WITH bronze AS (
  SELECT *,
         nullif(regexp_extract(source_file, 'year=(\d{4})', 1), '') AS ingest_year,
         nullif(regexp_extract(source_file, 'month=(\d{2})', 1), '') AS ingest_month
  FROM landed_flights
),
valid AS (SELECT * FROM bronze WHERE ingest_year IS NOT NULL AND ingest_month IS NOT NULL),
newest AS (SELECT ingest_year, ingest_month, max(file_modified) AS newest FROM valid GROUP BY 1, 2),
latest AS (
  SELECT v.* FROM valid v JOIN newest n
    ON v.ingest_year = n.ingest_year AND v.ingest_month = n.ingest_month AND v.file_modified = n.newest
)"""

MONTH_AXIS_MISMATCH_SQL = LATEST_BRONZE_DUCKDB_SQL + """,
per_month AS (
  SELECT ingest_year, ingest_month, count(*) AS rows,
         count(*) FILTER (WHERE NOT coalesce(Year = CAST(ingest_year AS INT)
                                             AND Month = CAST(ingest_month AS INT), FALSE)) AS other_month_rows
  FROM latest GROUP BY 1, 2
)
SELECT make_date(CAST(ingest_year AS INT), CAST(ingest_month AS INT), 1) AS month, rows, other_month_rows,
       ((20000 * other_month_rows + rows) // (2 * rows)) / 100.0 AS other_month_pct
FROM per_month
"""
