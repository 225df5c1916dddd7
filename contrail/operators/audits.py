"""Audit views over Bronze, Silver and Gold for data stewards and operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import attach_one_row, month_start, pct
from contrail.operators.acquisition import month_spine
from contrail.operators.quality import rule_pieces
from contrail.operators.versions import MONTH_KEY

def month_axis_mismatch(latest_bronze: DataFrame) -> DataFrame:
    """Per ingest month: rows whose own Year/Month differ from the file's month.

    A NULL Year or Month counts as different.
    """
    same = ((F.col("Year") == F.col("ingest_year").cast("int"))
            & (F.col("Month") == F.col("ingest_month").cast("int")))
    differs = ~F.coalesce(same, F.lit(False))
    return (latest_bronze.groupBy(*MONTH_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(differs).alias("other_month_rows"))
            .select(month_start(*MONTH_KEY).alias("month"), "rows", "other_month_rows",
                    pct("other_month_rows", "rows").alias("other_month_pct")))


def rejected_by_source_file(scored_bronze: DataFrame) -> DataFrame:
    """Rejections per landed file and version, with the number of rules fired."""
    rejected = F.col("rejection_reason").isNotNull()
    per_file = (scored_bronze.groupBy("source_file", "file_modified")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if(rejected).alias("rejected_rows")))
    # Distinct codes per file: pre-aggregated per (file, code) before counting.
    codes = (rule_pieces(scored_bronze.where(rejected), "source_file", "file_modified")
             .select("source_file", "file_modified", "code").distinct()
             .groupBy("source_file", "file_modified")
             .agg(F.count(F.lit(1)).cast("int").alias("rules_fired")))
    return (per_file.join(codes, ["source_file", "file_modified"], "left")
            .select("source_file", "file_modified", "rows", "rejected_rows",
                    pct("rejected_rows", "rows").alias("rejected_pct"),
                    F.coalesce("rules_fired", F.lit(0)).alias("rules_fired")))


def rule_violation_trend(rejected: DataFrame) -> DataFrame:
    """Violations per rule code and ingest month over all history."""
    pieces = rule_pieces(rejected, *MONTH_KEY)
    per_code = pieces.groupBy(*MONTH_KEY, "code").agg(F.count(F.lit(1)).alias("violations"))
    per_month = rejected.groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).alias("month_rejected_rows"))
    return (per_code.join(per_month, MONTH_KEY, "inner")
            .select(month_start(*MONTH_KEY).alias("month"), "code", "violations", "month_rejected_rows",
                    pct("violations", "month_rejected_rows").alias("share_pct")))


def rule_first_seen(trend: DataFrame) -> DataFrame:
    """When each rule fired first, last and most, from the rows of ``rule_violation_trend``.

    Of months with equally many violations the earliest is the peak.
    """
    earliest_peak = F.max(F.struct("violations", (-F.unix_date("month")).alias("earlier"))).alias("peak")
    return (trend.groupBy("code")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("latest_month"), earliest_peak)
            .select("code", "first_month", "latest_month",
                    F.date_from_unix_date((-F.col("peak.earlier")).cast("int")).alias("peak_month"),
                    F.col("peak.violations").alias("peak_violations")))


def month_status_board(landed: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One status line per calendar month: landing, versions, rows and quality.

    ``bronze`` holds every version; ``silver`` the scored latest versions.
    """
    versions = (bronze.groupBy(*MONTH_KEY)
                .agg(F.count_distinct("file_modified").cast("int").alias("versions"))
                .withColumn("month", month_start(*MONTH_KEY)).drop(*MONTH_KEY))
    is_clean = F.col("rejection_reason").isNull()
    quality = (silver.groupBy(*MONTH_KEY)
               .agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_if(is_clean).alias("clean_rows"),
                    F.count_if(~is_clean).alias("rejected_rows"))
               .withColumn("month", month_start(*MONTH_KEY)).drop(*MONTH_KEY))
    landed_flags = landed.select("month", F.lit(True).alias("landed")).distinct()
    known = landed_flags.select("month").unionByName(versions.select("month"))
    bounds = known.agg(F.min("month").alias("start"), F.max("month").alias("end"))
    board = (month_spine(bounds)
             .join(landed_flags, "month", "left")
             .join(versions, "month", "left")
             .join(quality, "month", "left"))
    rows = F.coalesce("bronze_rows", F.lit(0))
    is_landed = F.coalesce("landed", F.lit(False))
    return board.select(
        "month", is_landed.alias("landed"),
        F.coalesce("versions", F.lit(0)).alias("versions"),
        rows.cast("bigint").alias("bronze_rows"),
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.when(rows > 0, "loaded").when(is_landed, "empty").otherwise("gap").alias("status"))


def carrier_quality_scorecard(silver: DataFrame, kpi: DataFrame) -> DataFrame:
    """Per carrier and month: share of rows rejected next to clean punctuality.

    Keys are the rows' own year, month and carrier; NULLs form their own groups.
    """
    is_rejected = F.col("rejection_reason").isNotNull()
    scored = (silver.groupBy(F.col("year").cast("int").alias("year"),
                             F.col("month").cast("int").alias("month"), "reporting_airline")
              .agg(F.count(F.lit(1)).alias("scored_rows"), F.count_if(is_rejected).alias("rejected_rows")))
    clean = kpi.select("year", "month", "reporting_airline",
                       F.col("total_flights").alias("clean_flights"), "on_time_pct")
    cond = [scored[k].eqNullSafe(clean[k]) for k in ("year", "month", "reporting_airline")]
    return scored.join(clean, cond, "left").select(
        scored["year"], scored["month"], scored["reporting_airline"], "scored_rows", "rejected_rows",
        pct("rejected_rows", "scored_rows").alias("rejected_pct"), "clean_flights", "on_time_pct")


def gold_consistency_checks(clean: DataFrame, kpi: DataFrame, routes: DataFrame,
                            summary: DataFrame, airports: DataFrame,
                            cancellations: DataFrame) -> DataFrame:
    """Cross-checks between Gold tables and clean Silver, one row per check."""
    clean_rows = clean.agg(F.count(F.lit(1)).alias("clean_rows"))
    airport_total = airports.agg(F.sum("total_flights").alias("airport_flights"))
    doubled = F.coalesce(F.col("airport_flights"), F.lit(0)) == 2 * F.col("clean_rows")
    airport = attach_one_row(airport_total, clean_rows).select(
        F.lit("airport_double_count").alias("check_name"),
        F.when(doubled, 0).otherwise(1).cast("bigint").alias("violations"))

    # NULL data months form a group of their own in every table.
    keys = ["y", "m"]

    def month_sum(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy(F.coalesce("year", F.lit(-1)).alias("y"), F.coalesce("month", F.lit(-1)).alias("m"))
                .agg(F.sum("total_flights").alias(name)))

    per_month = (month_sum(kpi, "kpi").join(month_sum(routes, "routes"), keys, "full")
                 .join(month_sum(summary, "summary"), keys, "full"))
    agree = ((F.col("kpi") == F.col("routes")) & (F.col("kpi") == F.col("summary")))
    route_totals = per_month.agg(F.count_if(~F.coalesce(agree, F.lit(False))).alias("violations")).select(
        F.lit("route_totals").alias("check_name"), "violations")

    carrier_keys = ["year", "month", "reporting_airline"]
    cancel_sums = cancellations.groupBy(*carrier_keys).agg(F.sum("cancelled_flights").alias("by_code"))
    kpi_cancel = kpi.select(*carrier_keys, "cancelled_flights")
    cond = [cancel_sums[k].eqNullSafe(kpi_cancel[k]) for k in carrier_keys]
    matched = F.coalesce(F.col("by_code") == F.col("cancelled_flights"), F.lit(False))
    cancellation_totals = (cancel_sums.join(kpi_cancel, cond, "left")
                           .agg(F.count_if(~matched).alias("violations"))
                           .select(F.lit("cancellation_totals").alias("check_name"), "violations"))

    bands = F.col("operated_short_haul") + F.col("operated_medium_haul") + F.col("operated_long_haul")
    haul = kpi.agg(F.count_if(~F.coalesce(bands == F.col("operated_flights"), F.lit(False)))
                   .alias("violations")).select(F.lit("haul_bands").alias("check_name"), "violations")

    return (airport.unionByName(route_totals).unionByName(cancellation_totals).unionByName(haul)
            .withColumn("passed", F.col("violations") == 0))
