"""The run health report: eight sections of checks in one tall table.

Each section turns the small DataFrames of ``contrail.operators.checks`` into
report lines ``(section, severity, metric, value, detail)``. A section is
evaluated inside its own guard, so one that fails adds a WARN
``SECTION FAILED`` line and the others still run. The verdict comes first,
lines are numbered from 0, and the report is appended to the history table.

Section results are a few rows each (counts, a handful of months or rules),
so they are gathered on the driver to be numbered and formatted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import checks
from contrail.operators.checks import ERROR, INFO, SEVERITY_RANK, WARN
from contrail.operators.quality import Rule

REPORT_SCHEMA = ("run_id string, generated_at timestamp, section string, seq int, severity string, "
                 "severity_rank int, metric string, value string, detail string")
SECTIONS = ("1. Verdict", "2. Acquisition", "3. Coverage", "4. Reconciliation", "5. Data quality",
            "6. Pipeline", "7. Gold", "8. Volume")
FAILURE_DETAIL_CHARS = 400

Line = tuple[str, str, str, str | None]  # severity, metric, value, detail


def _ym(d) -> str:
    return "" if d is None else f"{d.year:04d}-{d.month:02d}"


def _listed(values: list[str]) -> str:
    return ", ".join(values) or "none"


@contextmanager
def kept(months: DataFrame) -> Iterator[DataFrame]:
    """Keep a table of one row per month while several checks read it, so that they count all flights once."""
    months = months.persist()
    try:
        yield months
    finally:
        months.unpersist()


class ReportInputs:
    """The layers and logs a report reads; any of them may be missing (None)."""

    def __init__(self, spark: SparkSession, *, bronze: DataFrame | None, silver: DataFrame | None,
                 rules: list[Rule], landed_months: DataFrame | None, ingestion_events: DataFrame | None,
                 refresh_events: DataFrame | None, gold: dict[str, DataFrame | None], as_of: date):
        self.spark = spark
        self.bronze = bronze
        self.silver = silver
        self.rules = rules
        self.landed_months = landed_months
        self.ingestion_events = ingestion_events
        self.refresh_events = refresh_events
        self.gold = gold
        self.as_of = as_of


# ------------------------------------------------------------------ sections

def acquisition_lines(inp: ReportInputs) -> list[Line]:
    rows = checks.acquisition_summary(inp.ingestion_events).orderBy("seq").collect()
    return [(r.severity, r.metric, r.value, r.detail) for r in rows]


def coverage_lines(inp: ReportInputs) -> list[Line]:
    """Is the newest month here, and is every month before it?"""
    with kept(checks.ingest_months(inp.bronze)) as months:
        return _coverage(inp, months)


def _coverage(inp: ReportInputs, months: DataFrame) -> list[Line]:
    held = checks.coverage_range(months).first()
    if held.months_present == 0:
        return [(ERROR, "Months in Bronze", "0", "nothing has been ingested yet")]
    newest = checks.freshness(months, inp.as_of).first()
    late = max(newest.months_behind, 0)
    lines: list[Line] = [(newest.severity, "Newest month", _ym(newest.last_month),
                          f"{late} behind {_ym(newest.expected_month)}, the newest one due" if late else "on schedule")]
    missing = [_ym(r.month) for r in checks.coverage_gaps(months).orderBy("month").collect()]
    lines.append((WARN if missing else INFO, "Missing in between", str(len(missing)), _listed(missing)))
    if inp.landed_months is not None:
        hollow = [_ym(r.month) for r in checks.empty_months(inp.landed_months, months).orderBy("month").collect()]
        lines.append((ERROR if hollow else INFO, "Landed but not in Bronze", str(len(hollow)), _listed(hollow)))
    lines.append((INFO, "Months in Bronze", str(held.months_present), f"since {_ym(held.first_month)}"))
    return lines


def reconciliation_lines(inp: ReportInputs, newest_update: DataFrame | None) -> list[Line]:
    """Did every ingested row reach exactly one Silver table?"""
    from contrail.operators.quality import clean_rows, rejected_rows
    from contrail.operators.versions import keep_latest_batch

    rec = checks.reconciliation(keep_latest_batch(inp.bronze), clean_rows(inp.silver),
                                rejected_rows(inp.silver)).first()
    lines: list[Line] = [(rec.severity, "Rows unaccounted for", f"{rec.unaccounted:,}",
                          f"{rec.bronze_rows:,} ingested, {rec.clean_rows:,} accepted, {rec.rejected_rows:,} rejected")]
    if newest_update is None:
        return [*lines, (WARN, "Ingest checks", "unknown", "the pipeline has logged no run")]
    for r in checks.expectation_metrics(newest_update).orderBy("name").collect():
        if r.name is None:
            lines.append((r.severity, "Ingest checks", "0", "the newest run logged none"))
        else:
            lines.append((r.severity, f"Rows failing {r.name}", str(r.failed), f"{r.passed} passed; {r.detail}"))
    return lines


def quality_lines(inp: ReportInputs, month: date | None) -> list[Line]:
    """How much of one month was rejected, is that unusual, and which rules did it?"""
    with kept(checks.month_quality(inp.silver)) as quality:
        return _quality(inp, quality, month)


def _quality(inp: ReportInputs, quality: DataFrame, month: date | None) -> list[Line]:
    chosen = checks.chosen_month(quality, month)
    rate = checks.rejection_rate(quality, chosen).first()
    if rate.month is None:
        return [(ERROR, "Scored rows", "0", "Silver holds no month to judge")]
    lines: list[Line] = [(rate.severity, f"Rejected in {_ym(rate.month)}", f"{rate.rejected_pct} %",
                          f"{rate.rejected_rows:,} of {rate.rows_evaluated:,} rows")]
    drift = checks.rejection_drift(quality, chosen).first()
    if drift is not None:
        lines.append((drift.severity, "Change in rejections", f"{drift.drift:+} points",
                      f"{drift.trailing_avg} % was usual over {drift.prior_months} earlier month(s)"))
    rejected = inp.silver.where(F.col("rejection_reason").isNotNull())
    new = [r.rule_code for r in checks.new_failure_modes(rejected, chosen).orderBy("rule_code").collect()]
    lines.append((WARN if new else INFO, "Rules broken since last month", str(len(new)), _listed(new)))
    for r in checks.rule_counts(rejected, chosen, inp.rules).orderBy("rank").collect():
        lines.append((INFO, f"Broke {r.rule}", f"{r.violations:,}", r.category))
    silent = [r.rule_code for r in checks.silent_rules(rejected, chosen, inp.rules).orderBy("rule_code").collect()]
    lines.append((INFO, "Rules nothing broke", str(len(silent)), _listed(silent)))
    return lines


def pipeline_lines(newest_update: DataFrame | None) -> list[Line]:
    """Did the newest run fail anywhere, and where did it spend its time?"""
    if newest_update is None or newest_update.isEmpty():
        return [(WARN, "Newest run", "unknown", "the pipeline has logged no run")]
    failed = checks.flow_errors(newest_update).first()
    lines: list[Line] = [(failed.severity, "Errors logged", str(failed.error_count), failed.detail)]
    planned = checks.refresh_techniques(newest_update).orderBy("seq").collect()
    whole = [r.flow for r in planned if r.gold_recompute]
    lines.append((WARN if whole else INFO, "Gold tables rebuilt whole", str(len(whole)), _listed(whole)))
    lines += [(INFO, f"Refresh of {r.flow}", r.technique, None) for r in planned]
    lines += [(INFO, f"Time in {r.flow}", f"{r.secs} s", f"wrote {r.rows_out:,} rows")
              for r in checks.flow_durations(newest_update).collect()]
    return lines


def gold_lines(inp: ReportInputs) -> list[Line]:
    """Can each Gold table be read, and does it reach the newest month?"""
    health = {r.table_name: r for r in checks.gold_health(inp.gold, checks.month_quality(inp.silver)).collect()}
    lines: list[Line] = []
    for r in (health[name] for name in inp.gold if name in health):
        if r.row_count is None:
            lines.append((r.severity, r.table_name, "missing", "the table cannot be read"))
        else:
            lines.append((r.severity, r.table_name, _ym(r.last_month) or "empty", f"{r.row_count:,} rows"))
    return lines


def volume_lines(inp: ReportInputs) -> list[Line]:
    """Does the newest month hold about as many flights and carriers as usual?"""
    kpi = inp.gold.get("airline_monthly_kpi")
    vol = checks.volume_anomaly(kpi).first()
    if vol.month is None:
        return [(INFO, "Months to compare", str(vol.flights), "a second month is needed")]
    gone = [r.reporting_airline for r in checks.carrier_dropouts(kpi).orderBy("reporting_airline").collect()]
    return [(vol.severity, f"Flights in {_ym(vol.month)}", f"{vol.flights:,}",
             f"{vol.deviation:+.1%} on the mean of {vol.prior_months} earlier month(s)"),
            (WARN if gone else INFO, "Carriers no longer reporting", str(len(gone)), _listed(gone))]


# ------------------------------------------------------------------ assembly

def guarded(section: str, build: Callable[[], list[Line]]) -> list[tuple[str, Line]]:
    """Run one section; a failure becomes a WARN SECTION FAILED line."""
    try:
        return [(section, line) for line in build()]
    except Exception as exc:
        return [(section, (WARN, "SECTION FAILED", type(exc).__name__, str(exc)[:FAILURE_DETAIL_CHARS]))]


def verdict_lines(body: list[tuple[str, Line]], update_id: str | None, acq_run: str | None,
                  generated_at: datetime) -> list[Line]:
    """Worst severity as FAIL / WARN / OK, counts of ERROR and WARN lines, and what the report covers."""
    errors = sum(1 for _, line in body if line[0] == ERROR)
    warns = sum(1 for _, line in body if line[0] == WARN)
    verdict = "FAIL" if errors else "WARN" if warns else "OK"
    severity = ERROR if errors else WARN if warns else INFO
    return [
        (severity, "Overall", verdict, f"{errors} line(s) need repair, {warns} need a look"),
        (INFO, "Covers pipeline run", update_id or "none", f"reported {generated_at:%Y-%m-%d %H:%M} UTC"),
        (INFO, "Covers acquisition run", acq_run or "none", None),
    ]


def build_report(inp: ReportInputs, month: date | None = None,
                 generated_at: datetime | None = None) -> DataFrame:
    """The full report as a DataFrame in the history table's schema."""
    spark = inp.spark
    generated_at = generated_at or datetime.now(timezone.utc)
    identity = None
    newest_update = None
    try:
        identity = checks.run_identity(inp.refresh_events, inp.ingestion_events, spark).first()
        if inp.refresh_events is not None:
            newest_update = checks.update_events(inp.refresh_events, checks.run_identity(
                inp.refresh_events, inp.ingestion_events, spark))
    except Exception:
        identity = None
    run_id = identity.run_id if identity is not None else generated_at.isoformat()
    body: list[tuple[str, Line]] = []
    body += guarded(SECTIONS[1], lambda: acquisition_lines(inp))
    body += guarded(SECTIONS[2], lambda: coverage_lines(inp))
    body += guarded(SECTIONS[3], lambda: reconciliation_lines(inp, newest_update))
    body += guarded(SECTIONS[4], lambda: quality_lines(inp, month))
    body += guarded(SECTIONS[5], lambda: pipeline_lines(newest_update))
    body += guarded(SECTIONS[6], lambda: gold_lines(inp))
    body += guarded(SECTIONS[7], lambda: volume_lines(inp))
    head = [(SECTIONS[0], line) for line in verdict_lines(
        body, identity.latest_update if identity else None, identity.latest_acq_run if identity else None,
        generated_at)]
    rows = [(run_id, generated_at, section, seq, sev, SEVERITY_RANK[sev], metric, value or "", detail)
            for seq, (section, (sev, metric, value, detail)) in enumerate(head + body)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def run_verdict(report: DataFrame) -> DataFrame:
    """Worst severity of a report's lines as FAIL / WARN / OK, with counts."""
    body = report.where(F.col("section") != SECTIONS[0])
    return body.agg(
        F.count_if(F.col("severity") == ERROR).alias("error_rows"),
        F.count_if(F.col("severity") == WARN).alias("warn_rows"),
        F.max("severity_rank").alias("max_rank"),
    ).select(
        F.when(F.col("error_rows") > 0, "FAIL").when(F.col("warn_rows") > 0, "WARN").otherwise("OK")
        .alias("verdict"), "error_rows", "warn_rows", "max_rank")


def append_report(report: DataFrame, history_path: str) -> None:
    """Append a report to the history table. A FAIL verdict is not an error here."""
    report.write.mode("append").parquet(history_path)
