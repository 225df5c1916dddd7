"""Report checks on a hand-made event log and on hand-made rejected rows; all events are made up for the tests."""

import json
from datetime import date, datetime, timedelta

import pytest

from contrail.operators import checks
from contrail.operators.quality import Rule
from contrail.streaming.event_log import EVENT_SCHEMA

START = datetime(2025, 9, 1, 8)
RULES = [Rule(f"DQ0{k}", f"DQ0{k}: rule {k}", "Critical", "false", k) for k in range(1, 5)]


def event(number, second, kind, message="", flow=None, level="INFO", **details):
    return (f"e{number}", START + timedelta(seconds=second), level, kind, message, ("u1", flow), json.dumps(details))


def progress(rows=None, expectations=None):
    out = {"metrics": {"num_output_rows": rows}}
    if expectations:
        out["data_quality"] = {"expectations": [
            {"name": name, "dataset": "bronze", "passed_records": good, "failed_records": bad} for name, good, bad in expectations]}
    return out


@pytest.fixture(scope="module")
def events(spark):
    rows = [event(1, 0, "planning_information", "Flow 'main.gold.kpi' has been planned to be executed as COMPLETE_RECOMPUTE."),
            event(2, 1, "planning_information", "Flow 'main.silver.clean' has been planned to be executed as INCREMENTAL."),
            event(3, 2, "planning_information", "Nothing is known of this flow"),
            event(4, 3, "flow_progress", flow="bronze", flow_progress=progress(10, [("valid_partition", 10, 2), ("has_flight_date", 9, 0)])),
            event(5, 9, "flow_progress", flow="bronze", flow_progress=progress("5", [("valid_partition", 5, 0)])),
            event(6, 4, "flow_progress", flow="silver", flow_progress=progress()),
            event(7, 6, "flow_progress", "older", "silver", "ERROR"), event(8, 7, "flow_progress", "newest", "silver", "ERROR")]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_refresh_techniques(events):
    assert [tuple(r) for r in checks.refresh_techniques(events).orderBy("seq").collect()] == [
        (1, "main.gold.kpi", "COMPLETE_RECOMPUTE", True), (2, "main.silver.clean", "INCREMENTAL", False),
        (3, "Nothing is known of this flow", "?", False)]


def test_flow_durations_and_errors(events):
    assert [tuple(r) for r in checks.flow_durations(events).collect()] == [("bronze", 6, 15), ("silver", 3, 0)]
    assert tuple(checks.flow_errors(events).first()) == (2, "ERROR", "newest")
    assert tuple(checks.flow_errors(events.where("level = 'INFO'")).first()) == (0, "INFO", "none")


def test_expectation_metrics(events):
    found = {r.name: tuple(r)[1:] for r in checks.expectation_metrics(events).collect()}
    assert found == {"valid_partition": (15, 2, "WARN", "rows DROPPED before Silver"), "has_flight_date": (9, 0, "INFO", "clean")}
    assert checks.expectation_metrics(events.limit(0)).first().detail == "none reported"


def test_rules_of_the_chosen_month(spark):
    rows = [("2025", "07", "DQ01: rule 1"), ("2025", "08", "DQ01: rule 1 | DQ03: rule 3"), ("2025", "08", "DQ03: rule 3"),
            ("2025", "08", "DQ99: unknown"), ("2025", "06", "DQ02: rule 2")]
    rejected = spark.createDataFrame(rows, "ingest_year string, ingest_month string, rejection_reason string")
    chosen = spark.createDataFrame([(date(2025, 8, 1),)], "month date")
    assert [tuple(r) for r in checks.rule_counts(rejected, chosen, RULES).orderBy("rank").collect()] == [
        (1, "DQ03: rule 3", "DQ03", "Critical", 2), (2, "DQ01: rule 1", "DQ01", "Critical", 1), (3, "DQ99: unknown", "DQ99", "?", 1)]
    assert {r.rule_code for r in checks.silent_rules(rejected, chosen, RULES).collect()} == {"DQ02", "DQ04"}
    assert {r.rule_code for r in checks.new_failure_modes(rejected, chosen).collect()} == {"DQ03", "DQ99"}
    first = spark.createDataFrame([(date(2025, 6, 1),)], "month date")
    assert checks.new_failure_modes(rejected, first).count() == 0


def test_gold_health(spark):
    quality = spark.createDataFrame([(date(2025, 8, 1), 5), (date(2025, 9, 1), 0)], "month date, clean_rows long")
    table = lambda *months: spark.createDataFrame([(2025, m) for m in months], "year int, month int")
    found = {r.table_name: tuple(r)[1:] for r in
             checks.gold_health({"new": table(7, 8), "old": table(7), "none": table(), "missing": None}, quality).collect()}
    assert found == {"new": (2, date(2025, 8, 1), "INFO"), "old": (1, date(2025, 7, 1), "WARN"), "none": (0, None, "WARN"),
                     "missing": (None, None, "WARN")}


def test_run_identity(spark, events):
    log = [("a1", "2025", "07", "landed", None, START), ("a2", "2025", "08", "failed", None, START + timedelta(days=1))]
    acquired = spark.createDataFrame(log, checks.INGESTION_EVENTS_SCHEMA)
    newer = spark.createDataFrame([(*event(9, 60, "create_update")[:5], ("u2", None), "{}")], EVENT_SCHEMA)
    assert tuple(checks.run_identity(events.union(newer), acquired, spark).first()) == ("u2", "a2", "u2")
    assert tuple(checks.run_identity(None, acquired, spark).first()) == (None, "a2", "a2")
    unknown = checks.run_identity(None, None, spark).first()
    assert unknown[:2] == (None, None) and datetime.fromisoformat(unknown.run_id)


def test_acquisition_summary_covers_the_newest_run(spark):
    later = START + timedelta(days=1)
    log = [("old", "2025", "06", "failed", "HTTP 403", START), ("new", "2025", "09", "not_published", "HTTP 404", later),
           ("new", "2025", "08", "failed", "No CSV in ZIP", later), ("new", "2025", "07", "landed", "5.5 MB", later)]
    events = spark.createDataFrame(log, checks.INGESTION_EVENTS_SCHEMA)
    assert [tuple(r) for r in checks.acquisition_summary(events).orderBy("seq").collect()] == [
        (1, "Months attempted", "3", "acquisition run new", "ERROR"), (2, "Landed", "1", None, "INFO"),
        (3, "Not published", "1", None, "WARN"), (4, "Failed", "1", None, "ERROR"),
        (5, "2025-07", "landed", "5.5 MB", "INFO"), (6, "2025-08", "failed", "No CSV in ZIP", "ERROR")]
    assert [tuple(r) for r in checks.acquisition_summary(events.limit(0)).collect()] == [
        (1, "No acquisition history", "0", "the ingestion log is empty", "INFO")]


def test_coverage_and_empty_months(spark):
    bronze = spark.createDataFrame([("2024", "12"), ("2025", "02"), ("2025", "02")], "ingest_year string, ingest_month string")
    months = checks.ingest_months(bronze)
    assert tuple(checks.coverage_range(months).first()) == (date(2024, 12, 1), date(2025, 2, 1), 2, "INFO")
    assert tuple(checks.coverage_range(checks.ingest_months(bronze.limit(0))).first()) == (None, None, 0, "ERROR")
    landed = spark.createDataFrame([(date(2024, 12, 1),), (date(2025, 1, 1),), (date(2025, 1, 1),)], "month date")
    assert [tuple(r) for r in checks.empty_months(landed, months).collect()] == [(date(2025, 1, 1), "ERROR")]
