from datetime import date, datetime

import pytest

from contrail.operators import acquisition as acq
from contrail.plans.acquisition import log_ingestion_events


def months(df):
    return [r.month for r in df.orderBy("month").collect()]


def listing(spark, paths):
    return spark.createDataFrame([(p, 1, datetime(2025, 1, 1)) for p in paths],
                                 "path string, length bigint, modification_time timestamp")


def test_landed_months_rules(spark):
    df = listing(spark, ["/l/year=2024/month=11/flights_2024_11.csv", "/l/year=2024/month=12/flights_2024_11.csv",
                         "/l/year=2025/month=1/flights_2025_1.csv", "/l/year=2025/month=02/FLIGHTS_2025_02.CSV",
                         "/l/year=2025/month=13/flights_2025_13.csv", "/l/year=2025/month=03/x/flights_2025_03.csv",
                         "/l/flights_2025_04.csv"])
    assert months(acq.landed_months(df)) == [date(2024, 11, 1), date(2025, 1, 1)]


def test_plan_after_latest_landed_across_year_end(spark):
    landed = spark.createDataFrame([(date(2024, 11, 1),)], "month date")
    assert months(acq.acquisition_plan(landed, date(2025, 3, 16))) == [date(2024, 12, 1), date(2025, 1, 1)]


def test_plan_nothing_landed_and_up_to_date(spark):
    empty = spark.createDataFrame([], "month date")
    assert months(acq.acquisition_plan(empty, date(2025, 4, 2))) == [date(2025, 1, 1), date(2025, 2, 1)]
    landed = spark.createDataFrame([(date(2025, 8, 1),)], "month date")
    assert months(acq.acquisition_plan(landed, date(2025, 10, 16))) == [date(2025, 9, 1)]


def test_reprocess_range(spark):
    landed = spark.createDataFrame([(date(2024, 11, 1),)], "month date")
    rows = acq.reprocess_plan(landed, "2024-11", "2025-01").orderBy("month").collect()
    assert [(r.month, r.landed) for r in rows] == [(date(2024, 11, 1), True), (date(2024, 12, 1), False),
                                                  (date(2025, 1, 1), False)]
    with pytest.raises(ValueError):
        acq.reprocess_plan(landed, "2025-02", "2025-01")
    with pytest.raises(ValueError):
        acq.reprocess_plan(landed, "2025-13")


def test_classify_fetches_precedence(spark):
    rows = [(1, 404, None, None, None), (2, 403, None, None, None), (3, 503, "network", None, None),
            (4, None, "network", None, None), (5, None, "other", 10, 10), (6, None, None, 499_999, None),
            (7, None, "bad_zip", 600_000, None), (8, None, "no_csv", 600_000, None),
            (9, None, None, 600_000, 499_999), (10, None, None, 600_000, 5_767_168), (11, 200, None, None, None)]
    df = spark.createDataFrame(rows, "attempt_id bigint, http_code int, error_kind string, "
                                     "archive_bytes bigint, csv_bytes bigint")
    got = {r.attempt_id: (r.status, r.detail) for r in acq.classify_fetches(df).collect()}
    assert got[1] == ("not_published", "HTTP 404") and got[2] == ("failed", "HTTP 403")
    assert got[3] == ("not_published", "HTTP 503") and got[4] == ("not_published", "Network error")
    assert got[5] == ("failed", "Other error")
    assert got[6] == ("not_published", "File too small (not published yet)")
    assert got[7] == ("not_published", "Corrupt ZIP") and got[8] == ("failed", "No CSV in ZIP")
    assert got[9] == ("not_published", "CSV too small (0.48 MB)") and got[10] == ("landed", "5.5 MB")
    assert got[11] == ("not_published", "File too small (not published yet)")


def test_attempts_are_appended_to_the_ingestion_log(spark, tmp_path):
    at, log = datetime(2025, 9, 1, 8), f"{tmp_path}/log"
    schema = "attempt_id long, run_id string, month date, status string, detail string, event_time timestamp"
    attempts = [(1, "r1", date(2025, 6, 1), "landed", "5.5 MB", at), (2, "r2", date(2025, 12, 1), "failed", None, at)]
    assert log_ingestion_events(spark.createDataFrame([], schema), log) == 0
    assert not (tmp_path / "log").exists()
    for attempt in attempts:
        assert log_ingestion_events(spark.createDataFrame([attempt], schema), log) == 1
    assert {tuple(r) for r in spark.read.parquet(log).collect()} == {
        ("r1", "2025", "06", "landed", "5.5 MB", at), ("r2", "2025", "12", "failed", None, at)}
