"""Jobs that store their layers: what they return is what a batch computation over the same lines gives."""

import io
import zipfile
from datetime import date, datetime

import pytest

from contrail import jobs
from contrail.operators import checks, versions
from contrail.plans import flight_table, gold_tables, monthly
from contrail.plans.lake import Lake

MONTH = ["ingest_year", "ingest_month"]


def same_rows(found, expected):
    assert found.columns == expected.columns
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_stored_silver_holds_the_newest_versions_scored(spark, tables):
    same_rows(jobs.silver_split(spark, tables), jobs.Inputs(spark, tables).silver())


def test_stored_bronze_reads_only_the_newest_partitions(spark, tables):
    found = jobs.keep_latest_batch(spark, tables)
    same_rows(found, jobs.Inputs(spark, tables).latest_bronze())
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
    assert "substring_index(file_version" in filters


def test_rebuild_returns_the_corrected_months_alone(spark, tables):
    inputs = jobs.Inputs(spark, tables)
    corrected = versions.corrected_months(inputs.bronze())
    expected = inputs.silver()
    same_rows(jobs.rebuild_silver(spark, tables),
              expected.join(corrected, MONTH, "left_semi").select(*expected.columns))


def test_gold_refresh_covers_the_months_of_every_version_of_corrected_months(spark, tables):
    inputs = jobs.Inputs(spark, tables)
    expected = gold_tables.refresh_months(inputs.scored_bronze(), versions.corrected_months(inputs.bronze()))
    same_rows(jobs.gold_refresh(spark, tables), expected)


def test_merged_flights_keep_the_newest_record_whatever_the_order(spark, tmp_path):
    old, new = datetime(2025, 2, 1), datetime(2025, 3, 1)

    def delivery(*rows):
        return spark.createDataFrame(
            [(2025, m, 5, carrier, n, "A", "B", 0.0, 0.0, delay, None, at) for m, carrier, n, delay, at in rows],
            "year int, month int, dayofmonth int, reporting_airline string, flight_number_reporting_airline int, "
            "origin string, dest string, cancelled double, diverted double, arrdelay double, depdelay double, "
            "file_modified timestamp")

    first = delivery((1, "X", 1, 5.0, old), (1, "X", 1, 5.0, old), (1, None, 2, None, old), (None, "X", 3, 1.0, old),
                     (2, "X", 4, 2.0, old))
    second = delivery((1, "X", 1, -3.0, new), (1, "X", 1, None, new), (None, "X", 3, 0.0, new))
    expected = {(1, "X", 1, -3.0, new, 2), (1, None, 2, None, old, 1), (None, "X", 3, 0.0, new, 2), (2, "X", 4, 2.0, old, 1)}
    for name, order in (("forward", [first, second, second]), ("backward", [second, first])):
        for rows in order:
            flight_table.merge_delivery(spark, f"{tmp_path}/{name}", rows)
        found = flight_table.read_flights(spark, f"{tmp_path}/{name}").select(
            "month", "reporting_airline", "flight_number_reporting_airline", "arrdelay", "file_modified", "versions")
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_a_failed_month_is_logged_and_reported_before_the_run_fails(spark, rules, tmp_path):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.writestr("notes.txt", "an archive without a CSV, made up for this test")
    archives = spark.createDataFrame([("/x/ontime_2025_9.zip", 900, content.getvalue())],
                                     "path string, length long, content binary")
    months = spark.createDataFrame([(date(2025, 9, 1),), (date(2025, 10, 1),)], "month date")
    lake = Lake(f"{tmp_path}/lake")
    with pytest.raises(monthly.MonthlyRunFailed):
        monthly.monthly_refresh(spark, f"{tmp_path}/landing", lake, rules, months=months, archives=archives,
                                as_of=date(2025, 12, 1), min_bytes=100)
    logged = {(r.year, r.month, r.status) for r in spark.read.parquet(lake.ops("ingestion_events")).collect()}
    assert logged == {("2025", "09", "failed"), ("2025", "10", "not_published")}
    assert spark.read.parquet(lake.ops("run_summary")).where("section = '1. Verdict'").count() > 0


def test_run_history_counts_each_run_by_itself(spark):
    def event(at, kind, run="r", flow=None, level="INFO", message="", details="{}"):
        return (str(at), datetime(2025, 1, 1, 0, 0, at), level, kind, message, (run, flow), details)

    written = '{"flow_progress": {"metrics": {"num_output_rows": "7"}}}'
    rows = [event(1, "flow_progress", flow="main.bronze.x", details=written),
            event(9, "flow_progress", flow="main.gold.y", details=written),
            event(2, "flow_progress", flow="main.bronze.x", level="ERROR", details='{"flow_pro'),
            event(3, "planning_information", message="Flow 'main.gold.y' executed as COMPLETE_RECOMPUTE."),
            event(5, "update_progress", details='{"update_progress": {"state": "RUNNING"}}'),
            event(8, "update_progress", details='{"update_progress": {"state": "COMPLETED"}}'),
            event(4, "create_update", run="other"), event(0, "user_action", run=None)]
    found = checks.refresh_run_history(spark.createDataFrame(rows, checks.REFRESH_EVENTS_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {
        ("r", datetime(2025, 1, 1, 0, 0, 1), 8, "COMPLETED", 1, 7, 1),
        ("other", datetime(2025, 1, 1, 0, 0, 4), None, None, 0, 0, 0)}
