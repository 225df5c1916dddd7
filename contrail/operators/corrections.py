"""What a corrected delivery of a month changed, flight by flight.

Both versions are reduced to distinct records with a count on each side, so
equal records cancel out before anything is sorted or paired. What is left is a
small part of a month, paired within each flight.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.versions import LATEST_BRONZE_DUCKDB_SQL, MONTH_KEY, VERSION_KEY, version_table

FLIGHT = ["year", "month", "dayofmonth", "reporting_airline", "flight_number_reporting_airline", "origin", "dest"]
SHOWN = ["cancelled", "depdelay", "arrdelay"]
LINEAGE = ["source_file", "file_modified", *MONTH_KEY]


def correction_changes(bronze: DataFrame) -> DataFrame:
    """Flights added, withdrawn or changed between the two newest versions of each month delivered again.

    ``bronze`` has lower-case columns and every version. Records are compared
    in all columns but their lineage, NULL equal to NULL. Records left over
    within one flight are paired in their order, NULL first; pairs are
    ``changed``, the others ``added`` or ``withdrawn``.
    """
    compared = [c for c in bronze.columns if c not in LINEAGE]
    # At most two rows for each ingest month.
    versions = (version_table(bronze).where("versions > 1 and version_rank <= 2")
                .select(*VERSION_KEY, F.when(F.col("version_rank") == 1, 1).otherwise(-1).alias("side")))
    surplus = (bronze.join(F.broadcast(versions), VERSION_KEY).groupBy(*MONTH_KEY, *compared)
               .agg(F.sum("side").alias("surplus")).where("surplus != 0"))
    left_over = surplus.withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("surplus")))).withColumn("is_new", F.col("surplus") > 0)
    in_order = Window.partitionBy(*MONTH_KEY, *FLIGHT, "is_new").orderBy(*[F.asc_nulls_first(c) for c in compared])
    record = F.struct(*compared)
    pairs = (left_over.withColumn("place", F.row_number().over(in_order)).groupBy(*MONTH_KEY, *FLIGHT, "place")
             .agg(F.max(F.when(~F.col("is_new"), record)).alias("old"), F.max(F.when(F.col("is_new"), record)).alias("new")))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]))
    change = F.when(both, "changed").when(F.col("new").isNotNull(), "added").otherwise("withdrawn")
    return pairs.select(*MONTH_KEY, *FLIGHT, change.alias("change"), F.when(both, differing).alias("changed_columns"),
                        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in SHOWN for side in ("old", "new")])


def restatements(then: DataFrame, now: DataFrame, figures: list[str]) -> DataFrame:
    """Two states of a carrier scorecard side by side, and whether a figure of a carrier's month was restated."""
    key = ["year", "month", "reporting_airline"]
    before, after = (card.select(*key, *[F.col(c).alias(f"{c}_{when}") for c in figures], F.lit(True).alias(f"is_{when}"))
                     for card, when in ((then, "then"), (now, "now")))
    both = before.join(after, [before[k].eqNullSafe(after[k]) for k in key], "full")
    differs = reduce(lambda a, b: a | b, [~F.col(f"{c}_then").eqNullSafe(F.col(f"{c}_now")) for c in figures])
    return both.select(*[F.when(F.col("is_now"), after[k]).otherwise(before[k]).alias(k) for k in key],
                       *[f"{c}_{when}" for c in figures for when in ("then", "now")],
                       F.coalesce(F.col("is_then") & F.col("is_now") & differs, F.lit(False)).alias("restated"))


# Number of changes of each kind per corrected month and carrier, in DuckDB SQL over the landed_flights table.
CORRECTION_COUNTS_SQL = LATEST_BRONZE_DUCKDB_SQL + """,
versions AS (SELECT ingest_year, ingest_month, file_modified AS version,
                    row_number() OVER (PARTITION BY ingest_year, ingest_month ORDER BY file_modified DESC) AS nth
             FROM (SELECT DISTINCT ingest_year, ingest_month, file_modified FROM valid)),
records AS (SELECT v.* EXCLUDE (source_file, file_modified), nth FROM valid v JOIN versions n
            ON v.ingest_year = n.ingest_year AND v.ingest_month = n.ingest_month AND v.file_modified = n.version),
fixed AS (SELECT ingest_year, ingest_month FROM versions WHERE nth = 2),
new_only AS (SELECT * EXCLUDE nth FROM records SEMI JOIN fixed USING (ingest_year, ingest_month) WHERE nth = 1
             EXCEPT ALL SELECT * EXCLUDE nth FROM records WHERE nth = 2),
old_only AS (SELECT * EXCLUDE nth FROM records WHERE nth = 2 EXCEPT ALL SELECT * EXCLUDE nth FROM records WHERE nth = 1),
sides AS (SELECT *, 1 AS is_new FROM new_only UNION ALL SELECT *, 0 FROM old_only),
flights AS (SELECT ingest_year, ingest_month, Year, Month, DayofMonth, Reporting_Airline, Flight_Number_Reporting_Airline,
                   Origin, Dest, sum(is_new) AS news, count(*) - sum(is_new) AS olds FROM sides GROUP BY ALL)
SELECT ingest_year, ingest_month, Reporting_Airline AS reporting_airline, CAST(sum(least(news, olds)) AS BIGINT) AS changed,
       CAST(sum(greatest(news - olds, 0)) AS BIGINT) AS added, CAST(sum(greatest(olds - news, 0)) AS BIGINT) AS withdrawn
FROM flights GROUP BY ALL
"""
