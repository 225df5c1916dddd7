"""Named jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of input Parquet tables (see
``contrail.sources.tables``). Each job reads the whole tables it needs,
derives Bronze, Silver or Gold with the operators, and returns a DataFrame.
Jobs that must write tables (streams, reprocessing, Gold materialization) do
so under a fresh folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import ingest_month, ingest_year
from contrail.operators import acquisition as acq
from contrail.operators import audits, change_points, checks, corrections, forecast, gold, gold_states, percentiles, propagation, \
    quality, versions
from contrail.operators import bronze as bronze_ops
from contrail.plans import acquisition as acquisition_runs
from contrail.plans import flight_table, gold_tables, monthly, refresh, report, states
from contrail.plans.lake import Lake, read_partitioned, stored_versions, version_board
from contrail.session import new_work_dir
from contrail.sources import landing
from contrail.sources.tables import read_optional, read_table
from contrail.streaming import bronze as bronze_stream
from contrail.streaming import silver as silver_stream

# Least size of an archive, and of its CSV, in the table of abridged archives.
SMALL_ARCHIVE_BYTES = 20_000
# Reporting date of a run unless one is given.
DEFAULT_AS_OF = date(2025, 10, 16)
# Reporting date of the monthly refresh, and the range of the reprocess run.
REFRESH_AS_OF = date(2026, 2, 16)
REPROCESS_RANGE = ("2024-12", "2025-09")
# Day whose published scorecard is compared with today's.
RESTATED_SINCE = datetime(2025, 7, 1, tzinfo=timezone.utc)
# Last ingest month that forecasts learn from.
LEARN_UP_TO = "2025-05"
# First month of a reprocess request unless one is given.
DEFAULT_REPROCESS_START = "2024-11"


class Inputs:
    """The input tables of one folder and the layers derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def landed(self) -> DataFrame:
        return self.table("landed_flights")

    def rules(self) -> list[quality.Rule]:
        return quality.load_rules(self.table("quality_rules"))

    def bronze(self) -> DataFrame:
        """Landed lines with a valid partition, every version and repeat."""
        return bronze_ops.bronze_rows(self.landed)

    def latest_bronze(self) -> DataFrame:
        """Bronze reduced to each ingest month's newest file version."""
        return versions.keep_latest_batch(self.bronze())

    def scored_bronze(self) -> DataFrame:
        """Every Bronze row scored (all versions)."""
        return quality.score_rows(self.bronze(), self.rules())

    def silver(self) -> DataFrame:
        """Latest-version Bronze rows scored: the union of both Silver tables."""
        return quality.score_rows(self.latest_bronze(), self.rules())

    def clean(self) -> DataFrame:
        return quality.clean_rows(self.silver())

    def rejected(self) -> DataFrame:
        return quality.rejected_rows(self.silver())

    def stored_silver(self) -> DataFrame:
        """Scored rows stored once, for jobs that read them many times."""
        path = f"{new_work_dir(self.spark, 'silver')}/scored"
        self.silver().write.parquet(path)
        return self.spark.read.parquet(path)

    def deliveries(self) -> list[DataFrame]:
        """Landed lines as they arrived: each month's first file version, then the later ones."""
        month = F.concat_ws("/", ingest_year("source_file"), ingest_month("source_file"))
        landed = self.landed.withColumn("delivery_month", month)
        first = landed.groupBy("delivery_month").agg(F.min("file_modified").alias("first_modified"))
        # One row per month: sent to every task, so that the lines themselves stay where they are.
        tagged = landed.join(F.broadcast(first), "delivery_month")
        is_first = F.col("file_modified") == F.col("first_modified")
        return [tagged.where(c).select(*self.landed.columns) for c in (is_first, ~is_first)]

    @property
    def landing_schema(self):
        return bronze_stream.landing_columns(self.landed.schema)

    def scored_lake(self) -> Lake:
        """A lake whose Bronze and Silver took in the deliveries one after the other."""
        lake = Lake(new_work_dir(self.spark, "lake"))
        schema = bronze_stream.bronze_schema(self.landing_schema)
        for i, delivery in enumerate(self.deliveries()):
            bronze_stream.write_bronze_batch(delivery, lake, f"t{i:06d}")
            silver_stream.run_silver_stream(self.spark, lake, schema, self.rules())
        return lake

    def running_lake(self) -> Lake:
        """A lake in operation: all layers filled from the landed lines, with the logs so far."""
        lake = Lake(new_work_dir(self.spark, "lake"))
        for table, log in (("ingestion_events", "ingestion_events"), ("refresh_events", "pipeline_events"),
                           ("run_summary", "run_summary")):
            rows = read_optional(self.spark, self.tables_dir, table)
            if rows is not None:
                rows.write.parquet(lake.ops(log))
        refresh.refresh_from_rows(self.spark, self.landed, lake, self.rules())
        return lake

    def kpi(self) -> DataFrame:
        return gold.airline_monthly_kpi(self.clean())

    def landed_months(self) -> DataFrame:
        return acq.landed_months(self.table("landing_files"))

    def classified_fetches(self) -> DataFrame:
        return acq.classify_fetches(self.table("fetch_attempts"))

    def month_quality(self) -> DataFrame:
        return checks.month_quality(self.silver())

    def identity(self) -> DataFrame:
        return checks.run_identity(read_optional(self.spark, self.tables_dir, "refresh_events"),
                                   read_optional(self.spark, self.tables_dir, "ingestion_events"),
                                   self.spark)

    def newest_update_events(self) -> DataFrame:
        return checks.update_events(self.table("refresh_events"), self.identity())


# ---------------------------------------------------------------- Bronze / Silver

def add_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest year and month derived from each distinct source file path."""
    return bronze_ops.lineage_by_file(Inputs(spark, tables_dir).landed)


def partition_expectation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """valid_partition counts over all landed lines."""
    return bronze_ops.partition_expectation(Inputs(spark, tables_dir).landed)


def flight_date_expectation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """has_flight_date counts over Bronze rows."""
    return bronze_ops.flight_date_expectation(Inputs(spark, tables_dir).bronze())


def lowercase_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with lower-cased column names."""
    return quality.lowercase_columns(Inputs(spark, tables_dir).landed)


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Bronze row with its rejection_reason."""
    return Inputs(spark, tables_dir).scored_bronze()


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows (every version) that break no rule."""
    return quality.clean_rows(Inputs(spark, tables_dir).scored_bronze())


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows (every version) that break a rule, with reasons."""
    return quality.rejected_rows(Inputs(spark, tables_dir).scored_bronze())


def ingestion_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per ingest month and file version."""
    return versions.ingestion_batches(Inputs(spark, tables_dir).bronze())


def keep_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every version in Bronze, then read each month's newest one."""
    inputs = Inputs(spark, tables_dir)
    lake = Lake(new_work_dir(spark, "lake"))
    bronze_stream.write_bronze_batch(inputs.landed, lake, "t000000")
    current = refresh.read_current_bronze(spark, lake, inputs.landing_schema)
    return current.select(*inputs.landed.columns, "ingest_year", "ingest_month")


def version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest against previous version of corrected months, per carrier."""
    return versions.version_comparison(Inputs(spark, tables_dir).scored_bronze())


def correction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight that a corrected delivery added, withdrew or changed."""
    return corrections.correction_changes(quality.lowercase_columns(Inputs(spark, tables_dir).bronze()))


def rejection_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days with a steady violation rate, per rule."""
    inputs = Inputs(spark, tables_dir)
    return change_points.rejection_change_points(inputs.silver(), inputs.rules())


# ---------------------------------------------------------------- Gold

def airline_monthly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.airline_monthly_kpi(Inputs(spark, tables_dir).clean())


def route_monthly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.route_monthly_kpi(Inputs(spark, tables_dir).clean())


def route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.route_summary(Inputs(spark, tables_dir).clean())


def airport_daily_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.airport_daily_ops(Inputs(spark, tables_dir).clean())


def delay_cause_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.delay_cause_analysis(Inputs(spark, tables_dir).clean())


def time_block_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.time_block_performance(Inputs(spark, tables_dir).clean())


def cancellation_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.cancellation_analysis(Inputs(spark, tables_dir).clean())


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.monthly_trend(Inputs(spark, tables_dir).kpi())


def arrival_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return percentiles.arrival_delay_percentiles(Inputs(spark, tables_dir).clean())


def route_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return percentiles.route_delay_percentiles(Inputs(spark, tables_dir).clean())


def scorecard_restatements(spark: SparkSession, tables_dir: str, as_of: datetime = RESTATED_SINCE) -> DataFrame:
    """The carrier scorecard as it stood at ``as_of``, beside today's."""
    inputs = Inputs(spark, tables_dir)
    known = versions.keep_latest_batch(inputs.bronze().where(F.col("file_modified") <= F.lit(as_of)))
    then = gold.airline_monthly_kpi(quality.clean_rows(quality.score_rows(known, inputs.rules())))
    return corrections.restatements(then, inputs.kpi(), ["total_flights", "on_time_pct", "avg_arr_delay_min"])


def delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return propagation.delay_chains(Inputs(spark, tables_dir).clean())


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return propagation.missed_connections(Inputs(spark, tables_dir).clean())


def arrival_delay_forecast(spark: SparkSession, tables_dir: str, learn_up_to: str = LEARN_UP_TO) -> DataFrame:
    """Learn from ingest months up to ``learn_up_to``, store the model, and forecast every later flight with it."""
    flights = propagation.operated(Inputs(spark, tables_dir).clean()).where("arrdelay is not null")
    past = F.concat_ws("-", "ingest_year", "ingest_month") <= learn_up_to
    path = f"{new_work_dir(spark, 'models')}/arrival_delay"
    forecast.learn_arrival_delay(flights.where(past)).save(path)
    return forecast.forecast_arrival_delay(flights.where(~past), forecast.PipelineModel.load(path)).select(
        "year", "month", "dayofmonth", "reporting_airline", "flight_number_reporting_airline", "origin", "dest", "crsdeptime",
        "depdelay", "arrdelay", "forecast_arr_delay")


# ---------------------------------------------------------------- audits

def month_axis_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.month_axis_mismatch(Inputs(spark, tables_dir).latest_bronze())


def rejected_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.rejected_by_source_file(Inputs(spark, tables_dir).scored_bronze())


def rule_violation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.rule_violation_trend(Inputs(spark, tables_dir).rejected())


def rule_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.rule_first_seen(rule_violation_trend(spark, tables_dir))


def carrier_otp_percentile_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return percentiles.carrier_percentile_trend(arrival_delay_percentiles(spark, tables_dir))


def month_status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return audits.month_status_board(inputs.landed_months(), inputs.bronze(), inputs.silver())


def carrier_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return audits.carrier_quality_scorecard(inputs.silver(), inputs.kpi())


def gold_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = quality.clean_rows(Inputs(spark, tables_dir).stored_silver())
    return audits.gold_consistency_checks(
        clean, gold.airline_monthly_kpi(clean), gold.route_monthly_kpi(clean), gold.route_summary(clean),
        gold.airport_daily_ops(clean), gold.cancellation_analysis(clean))


def detect_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return landing.detect_overwrites(inputs.table("landing_files"), inputs.landed)


# ---------------------------------------------------------------- acquisition

def landed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).landed_months()


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months between the least and greatest ingest month of Bronze."""
    return acq.ingest_month_spine(Inputs(spark, tables_dir).bronze())


def acquisition_plan(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return acq.acquisition_plan(Inputs(spark, tables_dir).landed_months(), as_of)


def reprocess_plan(spark: SparkSession, tables_dir: str, start: str = DEFAULT_REPROCESS_START,
                   end: str | None = None, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return acq.reprocess_plan(Inputs(spark, tables_dir).landed_months(), start, end, as_of)


def classify_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).classified_fetches().select("attempt_id", "status", "detail")


def acquisition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acq.acquisition_counts(Inputs(spark, tables_dir).classified_fetches())


def ingestion_month_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acq.ingestion_month_history(Inputs(spark, tables_dir).table("ingestion_events"))


# ---------------------------------------------------------------- report checks

def run_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).identity()


def acquisition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.acquisition_summary(Inputs(spark, tables_dir).table("ingestion_events"))


def coverage_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.coverage_range(checks.ingest_months(Inputs(spark, tables_dir).bronze()))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.coverage_gaps(checks.ingest_months(Inputs(spark, tables_dir).bronze()))


def empty_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return checks.empty_months(inputs.landed_months(), checks.ingest_months(inputs.bronze()))


def freshness(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return checks.freshness(checks.ingest_months(Inputs(spark, tables_dir).bronze()), as_of)


def reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Bronze against both stored Silver tables."""
    inputs = Inputs(spark, tables_dir)
    lake = inputs.scored_lake()
    scored = refresh.read_scored(spark, lake, inputs.landing_schema)
    return checks.reconciliation(refresh.read_current_bronze(spark, lake, inputs.landing_schema),
                                 quality.clean_rows(scored), quality.rejected_rows(scored))


def expectation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.expectation_metrics(Inputs(spark, tables_dir).newest_update_events())


def expectation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.expectation_history(Inputs(spark, tables_dir).table("refresh_events"))


def rejection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    quality_by_month = Inputs(spark, tables_dir).month_quality()
    return checks.rejection_rate(quality_by_month, checks.chosen_month(quality_by_month))


def rejection_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    quality_by_month = Inputs(spark, tables_dir).month_quality()
    return checks.rejection_drift(quality_by_month, checks.chosen_month(quality_by_month))


def rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return checks.rule_counts(inputs.rejected(), checks.chosen_month(inputs.month_quality()), inputs.rules())


def silent_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return checks.silent_rules(inputs.rejected(), checks.chosen_month(inputs.month_quality()), inputs.rules())


def new_failure_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return checks.new_failure_modes(inputs.rejected(), checks.chosen_month(inputs.month_quality()))


def refresh_techniques(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.refresh_techniques(Inputs(spark, tables_dir).newest_update_events())


def flow_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.flow_durations(Inputs(spark, tables_dir).newest_update_events())


def refresh_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.refresh_run_history(Inputs(spark, tables_dir).table("refresh_events"))


def flow_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.flow_errors(Inputs(spark, tables_dir).newest_update_events())


def gold_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold tables computed from the tables, checked against Silver's last month."""
    silver = Inputs(spark, tables_dir).stored_silver()
    clean = quality.clean_rows(silver)
    tables = {name: build(clean) for name, build in gold.BUILDERS.items()}
    tables["monthly_trend"] = gold.monthly_trend(tables["airline_monthly_kpi"])
    return checks.gold_health(tables, checks.month_quality(silver))


def volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.volume_anomaly(Inputs(spark, tables_dir).kpi())


def carrier_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.carrier_dropouts(Inputs(spark, tables_dir).kpi())


def latest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.latest_report(Inputs(spark, tables_dir).table("run_summary"))


def alert_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.alert_condition(Inputs(spark, tables_dir).table("run_summary"))


def report_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.report_alert(Inputs(spark, tables_dir).table("run_summary"))


def report_history_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.report_history_trend(Inputs(spark, tables_dir).table("run_summary"))


# ---------------------------------------------------------------- Silver, reprocessing, Gold builds

def _silver_columns(inputs: Inputs) -> list[str]:
    return [c.lower() for c in inputs.landed.columns] + ["ingest_year", "ingest_month", "rejection_reason"]


def silver_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both Silver tables as stored after every delivery: clean rows have a NULL reason."""
    inputs = Inputs(spark, tables_dir)
    lake = inputs.scored_lake()
    return refresh.read_scored(spark, lake, inputs.landing_schema).select(*_silver_columns(inputs))


def corrected_month_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a lake with first deliveries, then corrections; its file versions and which are kept.

    The second refresh rebuilds Silver and Gold for the corrected months.
    """
    inputs = Inputs(spark, tables_dir)
    lake = Lake(new_work_dir(spark, "lake"))
    for delivery in inputs.deliveries():
        refresh.refresh_from_rows(spark, delivery, lake, inputs.rules())
    month = Window.partitionBy("ingest_year", "ingest_month")
    return (version_board(spark, lake).where(F.col("layer") == "bronze")
            .select("ingest_year", "ingest_month", "file_modified", "row_count", F.col("visible").alias("kept"),
                    F.count(F.lit(1)).over(month).cast("int").alias("versions")))


def rebuild_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild Silver for the months delivered more than once; their stored rows afterwards."""
    inputs = Inputs(spark, tables_dir)
    lake = inputs.scored_lake()
    corrected = refresh.corrected_months(stored_versions(spark, lake, "bronze"))
    refresh.rebuild_silver(spark, lake, inputs.landing_schema, inputs.rules(), corrected)
    stored = refresh.read_scored(spark, lake, inputs.landing_schema)
    return stored.join(corrected, ["ingest_year", "ingest_month"], "left_semi").select(*_silver_columns(inputs))


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Gold from the first deliveries, refresh it after the corrections; the months refreshed."""
    inputs = Inputs(spark, tables_dir)
    lake = Lake(new_work_dir(spark, "lake"))
    for delivery in inputs.deliveries():
        result = refresh.refresh_from_rows(spark, delivery, lake, inputs.rules())
    return gold_tables.refreshed_months(spark, lake, result.gold_refresh)


def scorecard_from_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier scorecard added up from partial sums, of which each delivery brought its own."""
    inputs = Inputs(spark, tables_dir)
    lake = Lake(new_work_dir(spark, "lake"))
    for number, delivery in enumerate(inputs.deliveries()):
        bronze_stream.write_bronze_batch(delivery, lake, f"t{number:06d}")
        refresh.refresh_silver(spark, lake, inputs.landing_schema, inputs.rules(), None)
        states.update_states(spark, lake, inputs.landing_schema)
    return gold_states.airline_monthly_kpi(states.read_states(spark, lake, inputs.landing_schema))


def lake_version_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored file version per layer, its writes and whether readers see it."""
    return version_board(spark, Inputs(spark, tables_dir).scored_lake())


def flight_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivery's clean rows into one table of flights."""
    inputs = Inputs(spark, tables_dir)
    path = f"{new_work_dir(spark, 'flights')}/flights"
    for delivery in inputs.deliveries():
        scored = quality.score_rows(bronze_ops.bronze_rows(delivery), inputs.rules())
        flight_table.merge_delivery(spark, path, quality.clean_rows(scored))
    return flight_table.read_flights(spark, path).select(
        *flight_table.FLIGHT_KEY, "cancelled", "diverted", "arrdelay", "depdelay", "file_modified", "versions")


def _monthly_run(inputs: Inputs, lake: Lake, months: DataFrame, as_of: date) -> DataFrame:
    """Run the monthly job over the delivered archives; its months' outcome, also if some months failed.

    A stage that broke down still fails the caller.
    """
    try:
        result = monthly.monthly_refresh(inputs.spark, lake.path("landing"), lake, inputs.rules(), months=months,
                                         archives=inputs.table("month_archives"), as_of=as_of)
    except monthly.MonthlyRunFailed as failed:
        result = failed.result
        if result.stage_failed:
            raise
    return monthly.month_results(inputs.spark, lake, result.fetched)


def monthly_refresh(spark: SparkSession, tables_dir: str, as_of: date = REFRESH_AS_OF) -> DataFrame:
    """Carry the months due from archive to Gold; what the tables hold for each afterwards."""
    inputs = Inputs(spark, tables_dir)
    months = acq.acquisition_plan(inputs.landed_months(), as_of)
    return _monthly_run(inputs, inputs.running_lake(), months, as_of)


def reprocess_months(spark: SparkSession, tables_dir: str, start: str = REPROCESS_RANGE[0],
                     end: str = REPROCESS_RANGE[1], as_of: date = REFRESH_AS_OF) -> DataFrame:
    """Fetch a range of months again, landed or not; rows before and after for each."""
    inputs = Inputs(spark, tables_dir)
    months = acq.reprocess_plan(inputs.landed_months(), start, end, as_of)
    lake = inputs.running_lake()
    # One row per calendar month, taken before the run changes the record.
    held = [(r.month, r.bronze_rows) for r in monthly.bronze_rows_by_month(spark, lake).collect()]
    before = spark.createDataFrame(held, "month date, rows_before bigint")
    after = _monthly_run(inputs, lake, months, as_of)
    return (after.join(before, "month", "left").na.fill(0, ["rows_before"])
            .select("month", "status", "rows_before", "bronze_rows", "clean_rows", "rejected_rows", "gold_flights"))


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the eight Gold tables from their SQL files; row count per table."""
    lake = Lake(new_work_dir(spark, "gold-build"))
    return gold_tables.build_gold(spark, quality.clean_rows(Inputs(spark, tables_dir).stored_silver()), lake)


def redefined_ratings(spark: SparkSession, tables_dir: str, definitions: dict[str, str]) -> DataFrame:
    """Build Gold, then apply edited ``definitions``; each carrier's monthly rating before and after."""
    lake = Lake(new_work_dir(spark, "gold-edit"))
    clean = quality.clean_rows(Inputs(spark, tables_dir).stored_silver())
    first, second = gold_tables.new_refresh_id(), gold_tables.new_refresh_id()
    gold_tables.materialize_sql(spark, gold.read_definitions(), clean, lake, first)
    gold_tables.redefine_gold(spark, gold.read_definitions(), definitions, clean, lake, second)
    key, shown = ["year", "month", "reporting_airline"], ["on_time_pct", "otp_rank", "otp_trend_direction"]

    def ratings(refresh_id: str, suffix: str) -> DataFrame:
        # The trend is stored whole each time. Naming the refresh also keeps Spark from reusing one scan for both.
        trend = read_partitioned(spark, lake.gold("monthly_trend")).where(F.col("refresh") == refresh_id)
        return trend.select(*key, F.struct(*[F.col(c).alias(f"{c}_{suffix}") for c in shown]).alias(suffix))

    before = ratings(first, "before")
    # A definition that the trend does not read leaves its ratings as they were.
    changed = gold.changed_definitions(gold.read_definitions(), definitions)
    after = ratings(second if "monthly_trend" in changed else first, "after")
    both = before.join(after, [before[k].eqNullSafe(after[k]) for k in key], "full")
    return both.select(*[F.coalesce(before[k], after[k]).alias(k) for k in key],
                       *[F.col(f"{when}.{c}_{when}") for c in shown for when in ("before", "after")])


# ---------------------------------------------------------------- acquisition runs

def extract_archives(spark: SparkSession, tables_dir: str, min_bytes: int = SMALL_ARCHIVE_BYTES) -> DataFrame:
    """Land the archives' first CSV members into a fresh landing tree; one outcome per archive."""
    work = new_work_dir(spark, "acquisition")
    outcomes = acquisition_runs.extract_archives(spark, Inputs(spark, tables_dir).table("archives"),
                                                 f"{work}/landing", f"{work}/outcomes", min_bytes)
    return outcomes.select("path", "month", "member", "csv_bytes", "status")


def log_ingestion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingestion log after appending one row per fetch attempt."""
    inputs = Inputs(spark, tables_dir)
    log_path = f"{new_work_dir(spark, 'ops')}/ingestion_events"
    inputs.table("ingestion_events").select(*acquisition_runs.LOG_COLUMNS).write.parquet(log_path)
    acquisition_runs.log_ingestion_events(inputs.classified_fetches(), log_path)
    return spark.read.parquet(log_path)


def monthly_acquisition(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Plan, land archives, classify and log; returns the appended log rows.

    The run fails after logging when an attempt failed; the rows it appended
    are returned either way.
    """
    inputs = Inputs(spark, tables_dir)
    work = new_work_dir(spark, "acquisition")
    try:
        result = acquisition_runs.monthly_acquisition(
            spark, f"{work}/landing", inputs.table("landing_files"), inputs.table("fetch_attempts"),
            inputs.table("archives"), f"{work}/ingestion_events", f"{work}/outcomes", as_of,
            archive_min_bytes=SMALL_ARCHIVE_BYTES)
        appended = result.appended
    except acquisition_runs.AcquisitionFailed as failed:
        appended = failed.appended
    return appended


# ---------------------------------------------------------------- report runs

def report_inputs(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> report.ReportInputs:
    """Report inputs computed from the tables (Gold built in the same plan)."""
    inputs = Inputs(spark, tables_dir)
    silver = inputs.stored_silver()
    clean = quality.clean_rows(silver)
    tables = {name: build(clean) for name, build in gold.BUILDERS.items()}
    tables["monthly_trend"] = gold.monthly_trend(tables["airline_monthly_kpi"])
    return report.ReportInputs(
        spark, bronze=inputs.bronze(), silver=silver, rules=inputs.rules(),
        landed_months=inputs.landed_months(),
        ingestion_events=read_optional(spark, tables_dir, "ingestion_events"),
        refresh_events=read_optional(spark, tables_dir, "refresh_events"), gold=tables, as_of=as_of)


def run_health_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Build the tall health report and append it to a copy of the report history."""
    new_report = report.build_report(report_inputs(spark, tables_dir, as_of))
    history = f"{new_work_dir(spark, 'ops')}/run_summary"
    existing = read_optional(spark, tables_dir, "run_summary")
    if existing is not None:
        existing.write.parquet(history)
    report.append_report(new_report, history)
    stored = spark.read.parquet(history)
    return stored.join(F.broadcast(stored.agg(F.max("generated_at").alias("generated_at"))),
                       "generated_at", "left_semi").select(*new_report.columns)


def run_verdict(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """FAIL / WARN / OK of a fresh report, with its error and warning counts."""
    return report.run_verdict(report.build_report(report_inputs(spark, tables_dir, as_of)))


# ---------------------------------------------------------------- streaming Silver

def silver_stream_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream Silver over a Bronze table that grows in two commits.

    Bronze takes each month's first file version, then the later ones. Silver
    runs after each commit and scores only the rows it has not seen; all rows of
    both Silver tables are returned with a ``layer``.
    """
    inputs = Inputs(spark, tables_dir)
    lake = inputs.scored_lake()
    schema = refresh.silver_schema(inputs.landing_schema)
    layers = []
    for layer in ("clean", "rejected"):
        rows = read_partitioned(spark, lake.layer(layer), schema)
        rows = spark.createDataFrame([], schema) if rows is None else rows
        layers.append(rows.withColumn("layer", F.lit(layer)))
    return layers[0].unionByName(layers[1]).select(*_silver_columns(inputs), "layer")
