"""Bronze: lineage columns and the two row expectations.

A landed CSV line becomes a Bronze row once it carries the ingest year and
month taken from its file path. Lines from files outside a ``year=YYYY`` /
``month=MM`` directory fail the ``valid_partition`` expectation and are
dropped; lines without a flight date fail ``has_flight_date`` and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import ingest_month, ingest_year

# Name and action of the two Bronze expectations.
VALID_PARTITION = "valid_partition"
HAS_FLIGHT_DATE = "has_flight_date"


def add_lineage(df: DataFrame, path_col: str = "source_file", at: Column | None = None) -> DataFrame:
    """Add ``ingest_year`` and ``ingest_month`` from the file path.

    Values are NULL, never empty, when the path lacks the pattern. When ``at``
    is given it is stored as ``ingested_at``.
    """
    out = df.withColumns({
        "ingest_year": ingest_year(path_col),
        "ingest_month": ingest_month(path_col),
    })
    if at is not None:
        out = out.withColumn("ingested_at", at)
    return out


def valid_partition(df: DataFrame) -> Column:
    """Expectation condition: both lineage columns are set."""
    return F.col("ingest_year").isNotNull() & F.col("ingest_month").isNotNull()


def bronze_rows(landed: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Landed lines with lineage, keeping only those with a valid partition.

    Every file version and every repeated line stays.
    """
    with_lineage = add_lineage(landed, path_col)
    return with_lineage.where(valid_partition(with_lineage))


def expectation_counts(df: DataFrame, name: str, cond: Column, action: str) -> DataFrame:
    """One row: passed and failed record counts for an expectation.

    A NULL condition counts as a failure, as a row expectation would.
    """
    passed = F.coalesce(cond, F.lit(False))
    return df.agg(
        F.count_if(passed).alias("passed_records"),
        F.count_if(~passed).alias("failed_records"),
    ).select(F.lit(name).alias("name"), "passed_records", "failed_records",
             F.lit(action).alias("action"))


def partition_expectation(landed: DataFrame, path_col: str = "source_file") -> DataFrame:
    """``valid_partition`` over raw landed lines; failing lines are dropped."""
    lineage = add_lineage(landed.select(path_col), path_col)
    return expectation_counts(lineage, VALID_PARTITION, valid_partition(lineage), "drop")


def flight_date_expectation(bronze: DataFrame) -> DataFrame:
    """``has_flight_date`` over Bronze rows; failing rows are kept."""
    return expectation_counts(bronze, HAS_FLIGHT_DATE, F.col("FlightDate").isNotNull(), "warn")


def lineage_by_file(landed: DataFrame, path_col: str = "source_file") -> DataFrame:
    """One row per distinct source file with its derived lineage."""
    return add_lineage(landed.select(path_col).distinct(), path_col)
