"""Health checks of a run, each a small DataFrame with typed columns.

The checks read the layers once into tiny per-month or per-update aggregates
(``month_quality``, ``update_events``) and work on those, so no check scans
the fact rows more than once and nothing is collected to the driver. Windows
without a partition appear only over such aggregates, whose size is bounded by
the number of calendar months or of one update's flows.

Severities are INFO, WARN and ERROR, ranked 1, 2 and 3.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import attach_one_row, half_up, keep_if_any, month_start, pct
from contrail.operators.acquisition import PUBLISH_LAG_MONTHS, month_spine, shift_month
from contrail.operators.quality import Rule, rule_pieces, rules_frame

INFO, WARN, ERROR = "INFO", "WARN", "ERROR"
SEVERITY_RANK = {INFO: 1, WARN: 2, ERROR: 3}

# Thresholds of the data-quality and volume checks.
REJECTION_PCT_FAIL = 5.0
DRIFT_POINTS_WARN = 1.0
DRIFT_WINDOW_MONTHS = 6
VOLUME_DEVIATION_WARN = 0.30
VOLUME_DEVIATION_FAIL = 0.40
VOLUME_WINDOW_MONTHS = 6
MAX_ERRORS_SHOWN = 5
ERROR_DETAIL_CHARS = 300

REFRESH_EVENTS_SCHEMA = ("id string, timestamp timestamp, level string, event_type string, "
                         "message string, origin struct<update_id:string, flow_name:string>, "
                         "details string")
INGESTION_EVENTS_SCHEMA = ("run_id string, year string, month string, status string, "
                           "detail string, event_time timestamp")
EXPECTATIONS_SCHEMA = ("array<struct<name:string, dataset:string, "
                       "passed_records:string, failed_records:string>>")


def severity_rank(severity: Column) -> Column:
    return (F.when(severity == ERROR, 3).when(severity == WARN, 2)
            .when(severity == INFO, 1).cast("int"))


def _ingest_label(prefix: str = "") -> Column:
    return F.concat(F.col(f"{prefix}ingest_year"), F.lit("-"), F.col(f"{prefix}ingest_month"))


def _ingest_date() -> Column:
    return month_start("ingest_year", "ingest_month")


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# ------------------------------------------------------------------ shared aggregates

def month_quality(silver: DataFrame) -> DataFrame:
    """Per ingest month of scored Silver rows: clean and rejected counts.

    ``last_clean_ingest`` is the newest file_modified among the month's clean
    rows, the month's ingestion time.
    """
    is_clean = F.col("rejection_reason").isNull()
    return (silver.groupBy("ingest_year", "ingest_month").agg(
        F.count_if(is_clean).alias("clean_rows"),
        F.count_if(~is_clean).alias("rejected_rows"),
        F.max(F.when(is_clean, F.col("file_modified"))).alias("last_clean_ingest"))
        .withColumn("month", _ingest_date())
        .withColumn("rejected_pct", pct("rejected_rows", F.col("clean_rows") + F.col("rejected_rows"))))


def chosen_month(quality: DataFrame, month: date | None = None) -> DataFrame:
    """One row (``month``) for the month the data-quality checks look at.

    By default the ingest month of the most recently ingested clean row, ties
    to the greatest month; ``month`` overrides it. Empty when there are no
    clean rows.
    """
    if month is not None:
        return quality.sparkSession.range(1).select(F.lit(month).alias("month"))
    with_clean = quality.where(F.col("clean_rows") > 0)
    return (with_clean.agg(F.max_by("month", F.struct("last_clean_ingest", "month")).alias("month"))
            .where(F.col("month").isNotNull()))


def _rejected_in(rejected: DataFrame, months: DataFrame) -> DataFrame:
    """Rejected rows of the given months (a one- or two-row frame)."""
    tagged = rejected.withColumn("month", _ingest_date())
    return tagged.join(F.broadcast(months), "month", "left_semi")


# ------------------------------------------------------------------ run identity

def run_identity(refresh_events: DataFrame | None, ingestion_events: DataFrame | None,
                 spark: SparkSession) -> DataFrame:
    """Newest pipeline update, newest acquisition run and the report's run id.

    A missing table counts as empty. Without either id the run id is the
    current time as text.
    """
    refresh = refresh_events if refresh_events is not None else empty_frame(spark, REFRESH_EVENTS_SCHEMA)
    acq = ingestion_events if ingestion_events is not None else empty_frame(spark, INGESTION_EVENTS_SCHEMA)
    tagged = (refresh.select(F.lit("update").alias("src"), F.col("origin.update_id").alias("id"),
                             F.col("timestamp").alias("at"))
              .unionByName(acq.select(F.lit("acq").alias("src"), F.col("run_id").alias("id"),
                                      F.col("event_time").alias("at"))))
    is_update = F.col("src") == "update"
    is_acq = F.col("src") == "acq"
    ids = tagged.agg(
        F.max_by(F.when(is_update, F.col("id")), F.when(is_update, F.col("at"))).alias("latest_update"),
        F.max_by(F.when(is_acq, F.col("id")), F.when(is_acq, F.col("at"))).alias("latest_acq_run"))
    return ids.withColumn("run_id", F.coalesce(
        "latest_update", "latest_acq_run",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def update_events(refresh_events: DataFrame, identity: DataFrame) -> DataFrame:
    """Events of the newest pipeline update (none when it is unknown)."""
    latest = identity.select(F.col("latest_update").alias("update_id")).where(F.col("update_id").isNotNull())
    return refresh_events.join(F.broadcast(latest),
                               F.col("origin.update_id") == F.col("update_id"), "left_semi")


# ------------------------------------------------------------------ acquisition section

def acquisition_summary(ingestion_events: DataFrame) -> DataFrame:
    """Counts for the newest acquisition run, then each failed or landed month.

    ``seq`` counts from 1. An empty log gives a single INFO row.
    """
    latest = ingestion_events.agg(F.max_by("run_id", "event_time").alias("run_id"))
    run_rows = ingestion_events.join(F.broadcast(latest.where(F.col("run_id").isNotNull())),
                                     "run_id", "left_semi")
    status = F.col("status")
    counts = run_rows.agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(status == "landed").alias("landed"),
        F.count_if(status == "not_published").alias("not_published"),
        F.count_if(status == "failed").alias("failed"),
        F.first("run_id", ignorenulls=True).alias("run_id"))
    failed_any = F.col("failed") > 0
    no_detail = F.lit(None).cast("string")
    lines = [
        (1, "Months attempted", "attempted", F.concat(F.lit("acquisition run "), F.col("run_id")),
         F.when(failed_any, ERROR).otherwise(INFO)),
        (2, "Landed", "landed", no_detail, F.lit(INFO)),
        (3, "Not published", "not_published", no_detail,
         F.when(F.col("not_published") > 0, WARN).otherwise(INFO)),
        (4, "Failed", "failed", no_detail, F.when(failed_any, ERROR).otherwise(INFO)),
    ]
    summary = None
    for seq, metric, count_col, detail, severity in lines:
        line = counts.where(F.col("attempted") > 0).select(
            F.lit(seq).alias("seq"), F.lit(metric).alias("metric"),
            F.col(count_col).cast("string").alias("value"), detail.alias("detail"),
            severity.alias("severity"))
        summary = line if summary is None else summary.unionByName(line)
    # One run attempts a handful of months, so ordering its rows is bounded work.
    items = (run_rows.where(status.isin("failed", "landed"))
             .withColumn("seq", (F.row_number().over(
                 Window.orderBy("year", "month", "status", "detail", "event_time")) + 4).cast("int"))
             .select("seq", F.concat("year", F.lit("-"), "month").alias("metric"),
                     F.col("status").alias("value"), "detail",
                     F.when(status == "failed", ERROR).otherwise(INFO).alias("severity")))
    none = counts.where(F.col("attempted") == 0).select(
        F.lit(1).alias("seq"), F.lit("No acquisition history").alias("metric"),
        F.lit("0").alias("value"), F.lit("the ingestion log is empty").alias("detail"),
        F.lit(INFO).alias("severity"))
    return summary.unionByName(items).unionByName(none)


# ------------------------------------------------------------------ coverage section

def ingest_months(bronze: DataFrame) -> DataFrame:
    """Distinct ingest months of Bronze with their row counts."""
    return (bronze.groupBy("ingest_year", "ingest_month").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("month", _ingest_date()))


def coverage_range(months: DataFrame) -> DataFrame:
    """First and last ingest month and how many are present; ERROR when empty."""
    return months.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                      F.count(F.lit(1)).alias("months_present")).withColumn(
        "severity", F.when(F.col("months_present") == 0, ERROR).otherwise(INFO))


def coverage_gaps(months: DataFrame) -> DataFrame:
    """Calendar months strictly between the first and last ingest month with no rows."""
    bounds = months.agg(F.min("month").alias("start"), F.max("month").alias("end"))
    return (month_spine(bounds).join(months, "month", "left_anti")
            .select("month", F.lit(WARN).alias("severity")))


def empty_months(landed: DataFrame, months: DataFrame) -> DataFrame:
    """Landed months that hold no Bronze rows."""
    return (landed.select("month").distinct().join(months, "month", "left_anti")
            .select("month", F.lit(ERROR).alias("severity")))


def freshness(months: DataFrame, as_of: date, lag: int = PUBLISH_LAG_MONTHS) -> DataFrame:
    """Months by which the newest ingest month trails ``as_of`` minus ``lag``.

    No row when Bronze is empty.
    """
    expected = shift_month(date(as_of.year, as_of.month, 1), -lag)
    return (months.agg(F.max("month").alias("last_month"))
            .where(F.col("last_month").isNotNull())
            .withColumn("expected_month", F.lit(expected))
            .withColumn("months_behind",
                        F.months_between("expected_month", "last_month").cast("int"))
            .withColumn("severity", F.when(F.col("months_behind") > 0, WARN).otherwise(INFO)))


# ------------------------------------------------------------------ reconciliation section

def reconciliation(bronze: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Bronze rows minus clean minus rejected; ERROR unless it is 0."""
    layer = F.col("layer")
    tagged = (bronze.select(F.lit("bronze").alias("layer"))
              .unionByName(clean.select(F.lit("clean").alias("layer")))
              .unionByName(rejected.select(F.lit("rejected").alias("layer"))))
    counts = tagged.agg(F.count_if(layer == "bronze").alias("bronze_rows"),
                        F.count_if(layer == "clean").alias("clean_rows"),
                        F.count_if(layer == "rejected").alias("rejected_rows"))
    unaccounted = F.col("bronze_rows") - F.col("clean_rows") - F.col("rejected_rows")
    return (counts.withColumn("unaccounted", unaccounted)
            .withColumn("severity", F.when(F.col("unaccounted") != 0, ERROR).otherwise(INFO)))


def expectation_elements(events: DataFrame) -> DataFrame:
    """One row per expectation entry in ``flow_progress`` event details.

    Unparseable JSON or a missing path contributes nothing; a non-numeric
    count becomes NULL.
    """
    text = F.get_json_object("details", "$.flow_progress.data_quality.expectations")
    parsed = F.from_json(text, EXPECTATIONS_SCHEMA)
    return (events.where(F.col("event_type") == "flow_progress")
            .select("*", F.explode(parsed).alias("e"))
            .select("*", F.col("e.name").alias("name"),
                    F.col("e.passed_records").try_cast("bigint").alias("passed_records"),
                    F.col("e.failed_records").try_cast("bigint").alias("failed_records")))


def expectation_metrics(newest_update_events: DataFrame) -> DataFrame:
    """Passed and failed totals per expectation in the newest update."""
    totals = (expectation_elements(newest_update_events).groupBy("name")
              .agg(F.sum("passed_records").alias("passed"), F.sum("failed_records").alias("failed")))
    failed = F.coalesce(F.col("failed") > 0, F.lit(False))
    reported = totals.select(
        "name", "passed", "failed",
        F.when(failed, WARN).otherwise(INFO).alias("severity"),
        F.when(failed & (F.col("name") == "valid_partition"), "rows DROPPED before Silver")
        .when(failed, "retained, warning only").otherwise("clean").alias("detail"))
    none = (totals.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
            .select(F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("passed"),
                    F.lit(None).cast("bigint").alias("failed"), F.lit(INFO).alias("severity"),
                    F.lit("none reported").alias("detail")))
    return reported.unionByName(none)


def expectation_history(refresh_events: DataFrame) -> DataFrame:
    """Expectation totals of every pipeline update, with the update's start."""
    with_update = refresh_events.where(F.col("origin.update_id").isNotNull()).withColumn(
        "update_id", F.col("origin.update_id"))
    totals = (expectation_elements(with_update).groupBy("update_id", "name")
              .agg(F.sum("passed_records").alias("passed"), F.sum("failed_records").alias("failed")))
    starts = with_update.groupBy("update_id").agg(F.min("timestamp").alias("update_start"))
    return totals.join(starts, "update_id", "inner").select(
        "update_id", "name", "passed", "failed", "update_start")


# ------------------------------------------------------------------ data-quality section

def rejection_rate(quality: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows evaluated and rejected % of the chosen month; ERROR above 5 %."""
    row = quality.join(F.broadcast(chosen), "month", "left_semi").select(
        "month", (F.col("clean_rows") + F.col("rejected_rows")).alias("rows_evaluated"),
        "rejected_rows", "rejected_pct")
    # A chosen month always has clean rows; without one, a single ERROR row.
    missing = (chosen.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
               .select(F.lit(None).cast("date").alias("month"), F.lit(0).cast("bigint").alias("rows_evaluated"),
                       F.lit(0).cast("bigint").alias("rejected_rows"),
                       F.lit(None).cast("double").alias("rejected_pct")))
    return row.unionByName(missing).withColumn(
        "severity", F.when(F.col("month").isNull() | (F.col("rejected_pct") > REJECTION_PCT_FAIL), ERROR)
        .otherwise(INFO))


def rejection_drift(quality: DataFrame, chosen: DataFrame,
                    window: int = DRIFT_WINDOW_MONTHS) -> DataFrame:
    """The chosen month's rate against the mean of up to six earlier months.

    Earlier months are those with clean rows; no row without one.
    """
    earlier = Window.orderBy("month").rowsBetween(-window, -1)
    trailing = (quality.where(F.col("clean_rows") > 0)
                .withColumn("prior_months", F.count("rejected_pct").over(earlier).cast("int"))
                .withColumn("trailing_avg", half_up(F.avg("rejected_pct").over(earlier))))
    return (trailing.join(F.broadcast(chosen), "month", "left_semi")
            .where(F.col("prior_months") > 0)
            .select("month", "rejected_pct", "prior_months", "trailing_avg",
                    half_up(F.col("rejected_pct") - F.col("trailing_avg")).alias("drift"))
            .withColumn("severity", F.when(F.col("drift") > DRIFT_POINTS_WARN, WARN).otherwise(INFO)))


def rule_counts(rejected: DataFrame, chosen: DataFrame, rules: list[Rule]) -> DataFrame:
    """Violations per rule in the chosen month, largest first.

    A row counts once for each rule in its reason. Unknown codes get the
    category '?'.
    """
    pieces = rule_pieces(_rejected_in(rejected, chosen))
    counts = pieces.groupBy("rule", "code").agg(F.count(F.lit(1)).alias("violations"))
    categories = rules_frame(rejected.sparkSession, rules).select(
        F.col("rule_code").alias("code"), "category")
    ranked = counts.join(F.broadcast(categories), "code", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("violations").desc(), "rule")).cast("int"))
    return ranked.select("rank", "rule", "code", F.coalesce("category", F.lit("?")).alias("category"),
                         "violations")


def silent_rules(rejected: DataFrame, chosen: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rule codes that did not fire in the chosen month."""
    fired = rule_pieces(_rejected_in(rejected, chosen)).select(F.col("code").alias("rule_code")).distinct()
    return (rules_frame(rejected.sparkSession, rules).select("rule_code")
            .join(fired, "rule_code", "left_anti"))


def new_failure_modes(rejected: DataFrame, chosen: DataFrame) -> DataFrame:
    """Codes fired in the chosen month but not in the previous calendar month.

    Nothing when the previous month had no rejected rows.
    """
    months = chosen.select("month").unionByName(
        chosen.select(F.add_months("month", -1).alias("month")))
    pieces = rule_pieces(_rejected_in(rejected, months), "month").select("month", "code").distinct()
    current = pieces.join(F.broadcast(chosen), "month", "left_semi").select("code")
    previous = pieces.join(F.broadcast(chosen.select(F.add_months("month", -1).alias("month"))),
                           "month", "left_semi").select("code")
    has_previous = previous.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    return (keep_if_any(current.join(previous, "code", "left_anti"), has_previous)
            .select(F.col("code").alias("rule_code"), F.lit(WARN).alias("severity")))


# ------------------------------------------------------------------ pipeline section

def _flow_and_technique() -> tuple[Column, Column]:
    """The flow a planning message names and how it is refreshed."""
    msg = F.col("message")
    flow = (F.when(F.instr(msg, "'") > 0, F.regexp_extract(msg, r"^[^']*'([^']*)", 1))
            .otherwise(F.substring(msg, 1, 60)))
    technique = (F.when(msg.contains("executed as "), F.regexp_extract(msg, r"(?s).*executed as ([^.]*)", 1))
                 .otherwise("?"))
    return flow, technique


def _gold_recompute(flow: Column, technique: Column) -> Column:
    return (technique == "COMPLETE_RECOMPUTE") & flow.contains(".gold.")


def _rows_out() -> Column:
    """Rows a progress event reports as written; unreadable counts are 0."""
    return F.coalesce(
        F.get_json_object("details", "$.flow_progress.metrics.num_output_rows").try_cast("bigint"), F.lit(0))


def refresh_run_history(refresh_events: DataFrame) -> DataFrame:
    """One line per pipeline run: start, duration, outcome, errors, rows ingested, full Gold recomputes.

    Run ids have few events each, so one partial aggregate per run suffices.
    """
    kind, flow_name, at = F.col("event_type"), F.col("origin.flow_name"), F.col("timestamp")
    progress_at = F.when(kind == "flow_progress", at)
    state = F.get_json_object("details", "$.update_progress.state")
    recompute = (kind == "planning_information") & _gold_recompute(*_flow_and_technique())
    ingested = F.when((kind == "flow_progress") & flow_name.contains(".bronze."), _rows_out()).otherwise(0)
    return (refresh_events.where(F.col("origin.update_id").isNotNull())
            .groupBy(F.col("origin.update_id").alias("update_id")).agg(
                F.min("timestamp").alias("started_at"),
                F.timestamp_diff("SECOND", F.min(progress_at), F.max(progress_at)).alias("secs"),
                F.max(F.when(kind == "update_progress", F.struct(at.alias("at"), state.alias("state"))))
                ["state"].alias("state"),
                F.count_if(F.col("level") == "ERROR").alias("errors"),
                F.sum(ingested).alias("bronze_rows"),
                F.count_if(recompute).alias("gold_recomputes")))


def refresh_techniques(newest_update_events: DataFrame) -> DataFrame:
    """Flow and refresh technique of each planning message, in time order."""
    flow, technique = _flow_and_technique()
    # One update holds one planning event per flow, a bounded set.
    planning = newest_update_events.where(F.col("event_type") == "planning_information")
    return (planning.select(
        F.row_number().over(Window.orderBy("timestamp", "id")).cast("int").alias("seq"),
        flow.alias("flow"), technique.alias("technique"))
        .withColumn("gold_recompute", _gold_recompute(F.col("flow"), F.col("technique"))))


def flow_durations(newest_update_events: DataFrame) -> DataFrame:
    """Seconds from first to last progress event and rows written, per flow."""
    return (newest_update_events
            .where((F.col("event_type") == "flow_progress") & F.col("origin.flow_name").isNotNull())
            .groupBy(F.col("origin.flow_name").alias("flow"))
            .agg(F.timestamp_diff("SECOND", F.min("timestamp"), F.max("timestamp")).alias("secs"),
                 F.sum(_rows_out()).alias("rows_out"))
            .orderBy(F.col("secs").desc(), "flow"))


def flow_errors(newest_update_events: DataFrame) -> DataFrame:
    """How many errors (capped at five) and the newest message, truncated."""
    errors = newest_update_events.where(F.col("level") == "ERROR")
    return errors.agg(F.count(F.lit(1)).alias("n"),
                      F.max_by("message", F.struct("timestamp", "id")).alias("newest")).select(
        F.least(F.col("n"), F.lit(MAX_ERRORS_SHOWN)).cast("int").alias("error_count"),
        F.when(F.col("n") > 0, ERROR).otherwise(INFO).alias("severity"),
        F.when(F.col("n") > 0, F.substring(F.coalesce("newest", F.lit("")), 1, ERROR_DETAIL_CHARS))
        .otherwise("none").alias("detail"))


# ------------------------------------------------------------------ Gold section

def gold_health(tables: dict[str, DataFrame | None], quality: DataFrame) -> DataFrame:
    """Row count and newest month per Gold table; WARN when empty or behind Silver.

    A table given as None (missing or unreadable) gives NULLs and WARN.
    """
    spark = quality.sparkSession
    silver_month = quality.where(F.col("clean_rows") > 0).agg(F.max("month").alias("silver_month"))
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               F.lit(None).cast("bigint").alias("row_count"),
                                               F.lit(None).cast("date").alias("last_month")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                                F.max(month_start("year", "month")).alias("last_month"))
                         .select(F.lit(name).alias("table_name"), "row_count", "last_month"))
    stats = parts[0]
    for part in parts[1:]:
        stats = stats.unionByName(part)
    behind = F.coalesce(F.col("last_month") < F.col("silver_month"), F.lit(False))
    lagging = F.col("row_count").isNull() | (F.col("row_count") == 0) | behind
    return (attach_one_row(stats, silver_month)
            .select("table_name", "row_count", "last_month",
                    F.when(lagging, WARN).otherwise(INFO).alias("severity")))


# ------------------------------------------------------------------ volume section

def monthly_volume(kpi: DataFrame) -> DataFrame:
    return (kpi.where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month").agg(F.sum("total_flights").alias("flights"))
            .withColumn("month_date", month_start("year", "month")))


def volume_anomaly(kpi: DataFrame, window: int = VOLUME_WINDOW_MONTHS) -> DataFrame:
    """The last month's flights against the mean of up to six earlier months."""
    volume = monthly_volume(kpi)
    order = Window.orderBy("month_date")
    earlier = order.rowsBetween(-window, -1)
    stats = (volume.withColumn("prior_months", F.count("flights").over(earlier).cast("int"))
             .withColumn("trailing_avg", F.avg("flights").over(earlier))
             .withColumn("is_last", F.row_number().over(Window.orderBy(F.col("month_date").desc())) == 1))
    deviation = F.when(F.col("trailing_avg") != 0,
                       (F.col("flights") - F.col("trailing_avg")) / F.col("trailing_avg")).otherwise(0.0)
    dev = F.abs(F.col("deviation"))
    last = (stats.where(F.col("is_last") & (F.col("prior_months") > 0))
            .select(F.col("month_date").alias("month"), F.col("flights").cast("bigint").alias("flights"),
                    "prior_months", "trailing_avg", deviation.alias("deviation"))
            .withColumn("severity", F.when(dev >= VOLUME_DEVIATION_FAIL, ERROR)
                        .when(dev >= VOLUME_DEVIATION_WARN, WARN).otherwise(INFO)))
    short = (volume.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < 2)
             .select(F.lit(None).cast("date").alias("month"), F.col("n").cast("bigint").alias("flights"),
                     F.lit(None).cast("int").alias("prior_months"),
                     F.lit(None).cast("double").alias("trailing_avg"),
                     F.lit(None).cast("double").alias("deviation"), F.lit(INFO).alias("severity")))
    return last.unionByName(short)


def carrier_dropouts(kpi: DataFrame) -> DataFrame:
    """Carriers present in the second-last month but missing from the last."""
    months = (monthly_volume(kpi).select("month_date")
              .withColumn("pos", F.row_number().over(Window.orderBy(F.col("month_date").desc())))
              .where(F.col("pos") <= 2))
    carriers = (kpi.withColumn("month_date", month_start("year", "month"))
                .join(F.broadcast(months), "month_date", "inner")
                .select("pos", "reporting_airline"))
    second_last = carriers.where(F.col("pos") == 2).select("reporting_airline")
    last = carriers.where(F.col("pos") == 1).select("reporting_airline")
    return second_last.subtract(last).select("reporting_airline", F.lit(WARN).alias("severity"))


# ------------------------------------------------------------------ report history

def newest_report(history: DataFrame) -> DataFrame:
    """All stored report rows at the greatest ``generated_at``."""
    newest = history.agg(F.max("generated_at").alias("generated_at"))
    return history.join(F.broadcast(newest), "generated_at", "left_semi")


def first_rows(report: DataFrame, limit: int = 100) -> DataFrame:
    """A report's first ``limit`` rows by seq (the rows an alert sees)."""
    return report.orderBy("seq", "section", "metric").limit(limit)


def latest_report(history: DataFrame, limit: int = 100) -> DataFrame:
    """The newest report, in order, with a status marker per row."""
    marker = (F.when(F.col("severity") == ERROR, "🔴").when(F.col("severity") == WARN, "🟡")
              .otherwise("🟢"))
    return first_rows(newest_report(history), limit).select(
        "seq", marker.alias("status"), "section", "metric", "value", "detail", "severity_rank")


def alert_condition(history: DataFrame, min_rank: int = 2, limit: int = 100) -> DataFrame:
    """Whether the newest report's worst severity rank reaches ``min_rank``."""
    return (first_rows(newest_report(history), limit)
            .agg(F.max("severity_rank").alias("max_rank"))
            .withColumn("alert", F.coalesce(F.col("max_rank") >= min_rank, F.lit(False))))


def report_alert(history: DataFrame, min_rank: int = 2, limit: int = 100) -> DataFrame:
    """The newest report's time, run id, size, worst visible rank and alert flag."""
    report = newest_report(history)
    size = report.agg(F.max("generated_at").alias("generated_at"), F.min("run_id").alias("run_id"),
                      F.count(F.lit(1)).alias("rows_total"))
    cond = alert_condition(history, min_rank, limit)
    return attach_one_row(size, cond).select(
        "generated_at", "run_id", "rows_total", "max_rank", "alert")


def report_history_trend(history: DataFrame) -> DataFrame:
    """One summary row per stored report (run id and generation time)."""
    sev = F.col("severity")
    per_report = history.groupBy("run_id", "generated_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(sev == ERROR).alias("error_rows"),
        F.count_if(sev == WARN).alias("warn_rows"),
        F.max("severity_rank").alias("max_rank"),
        F.count_if(F.col("metric") == "SECTION FAILED").alias("section_failures"))
    newest = history.agg(F.max("generated_at").alias("newest"))
    return (attach_one_row(per_report, newest)
            .withColumn("is_latest", F.col("generated_at") == F.col("newest")).drop("newest"))


# Independent statement of report_history_trend in DuckDB SQL over the
# run_summary table; the tests compare the Spark job with it.
REPORT_HISTORY_TREND_SQL = """
SELECT run_id, generated_at, count(*) AS rows,
       count(*) FILTER (WHERE severity = 'ERROR') AS error_rows,
       count(*) FILTER (WHERE severity = 'WARN') AS warn_rows,
       max(severity_rank) AS max_rank,
       count(*) FILTER (WHERE metric = 'SECTION FAILED') AS section_failures,
       generated_at = (SELECT max(generated_at) FROM run_summary) AS is_latest
FROM run_summary
GROUP BY run_id, generated_at
"""
