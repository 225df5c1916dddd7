"""The monthly job: fetched archives to Bronze, Silver, Gold and the health report.

The archives of the sought months are landed in the tree that Bronze reads,
every month is logged, and the lake is refreshed. If a month failed, nothing
landed is ingested in that run. Whatever stage failed, the run still writes its
health report; only then does it raise, so a scheduler sees the failure. A FAIL
verdict in the report does not fail the job.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import month_start
from contrail.operators.acquisition import landed_months, list_landing
from contrail.operators.quality import Rule
from contrail.plans import acquisition as acquisition_runs
from contrail.plans import gold_tables, refresh, report
from contrail.plans.lake import MONTH, Lake, is_current, read_partitioned, stored_versions
from contrail.streaming import bronze as bronze_stream


@dataclass
class MonthlyResult:
    fetched: DataFrame | None
    refresh: refresh.RefreshResult | None
    report: DataFrame
    failures: list[str]
    stage_failed: bool = False


class MonthlyRunFailed(RuntimeError):
    """A stage or a month failed; raised after the report is written."""

    def __init__(self, result: MonthlyResult):
        super().__init__("; ".join(result.failures))
        self.result = result


def lake_report(spark: SparkSession, landing_root: str, lake: Lake, rules: list[Rule],
                as_of: date) -> DataFrame:
    """Build the health report over a lake's stored tables and append it to its history."""
    schema = bronze_stream.stored_landing_schema(spark, lake.landing_schema)
    inputs = report.ReportInputs(
        spark, bronze=None if schema is None else refresh.read_bronze(spark, lake, schema),
        silver=None if schema is None else refresh.read_scored(spark, lake, schema), rules=rules,
        landed_months=landed_months(list_landing(spark, landing_root)),
        ingestion_events=read_partitioned(spark, lake.ops("ingestion_events")),
        refresh_events=read_partitioned(spark, lake.ops("pipeline_events")),
        gold=gold_tables.gold_tables(spark, lake), as_of=as_of)
    built = report.build_report(inputs)
    report.append_report(built, lake.ops("run_summary"))
    return built


def monthly_refresh(spark: SparkSession, landing_root: str, lake: Lake, rules: list[Rule], *,
                    months: DataFrame, archives: DataFrame, as_of: date,
                    min_bytes: int = acquisition_runs.MIN_FILE_BYTES) -> MonthlyResult:
    """Land the archives of ``months``, refresh the lake, then report, even on failure.

    ``months`` comes from an acquisition or a reprocess plan. Raises
    :class:`MonthlyRunFailed` after the report if anything failed.
    """
    failures: list[str] = []
    fetched = refreshed = None
    stage_failed = False
    run_id = uuid.uuid4().hex
    try:
        fetched = acquisition_runs.fetch_months(spark, months, archives, landing_root,
                                                lake.path("_acquisition", run_id), min_bytes)
        acquisition_runs.log_fetched_months(fetched, run_id, lake.ops("ingestion_events"))
        failed = fetched.where(F.col("status") == "failed").count()
        if failed:
            failures.append(f"acquisition: {failed} month(s) failed")
        else:
            refreshed = refresh.run_refresh(spark, landing_root, lake, rules)
    except Exception as exc:
        stage_failed = True
        failures.append(f"{type(exc).__name__}: {exc}")
    result = MonthlyResult(fetched, refreshed, lake_report(spark, landing_root, lake, rules, as_of), failures, stage_failed)
    if failures:
        raise MonthlyRunFailed(result)
    return result


def bronze_rows_by_month(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows of each ingest month's newest version, from the record of writes."""
    versions = stored_versions(spark, lake, "bronze")
    return (versions.where(is_current(versions)).groupBy(month_start(*MONTH).alias("month"))
            .agg(F.sum("row_count").alias("bronze_rows")))


def month_results(spark: SparkSession, lake: Lake, fetched: DataFrame) -> DataFrame:
    """What the stored tables hold for each fetched month: Bronze, both Silver tables and Gold."""
    schema = bronze_stream.stored_landing_schema(spark, lake.landing_schema)
    is_clean = F.col("rejection_reason").isNull()
    silver = (refresh.read_scored(spark, lake, schema).groupBy(month_start(*MONTH).alias("month"))
              .agg(F.count_if(is_clean).alias("clean_rows"), F.count_if(~is_clean).alias("rejected_rows")))
    rows = fetched.select("month", "status").join(bronze_rows_by_month(spark, lake), "month", "left")
    rows = rows.join(silver, "month", "left")
    kpi = gold_tables.read_gold(spark, lake, "airline_monthly_kpi")
    if kpi is None:
        rows = rows.withColumn("gold_flights", F.lit(0).cast("bigint"))
    else:
        flights = (kpi.groupBy(F.make_date("year", "month", F.lit(1)).alias("month"))
                   .agg(F.sum("total_flights").alias("gold_flights")))
        rows = rows.join(flights, "month", "left")
    return rows.na.fill(0, ["bronze_rows", "clean_rows", "rejected_rows", "gold_flights"])
