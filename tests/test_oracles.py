"""The Spark jobs against independent DuckDB statements of the same results."""

import datetime
import os

import duckdb
import pandas as pd
import pytest

from contrail import jobs
from contrail.operators import acquisition, checks, corrections, gold, propagation, versions

TABLES = ["fetch_attempts", "ingestion_events", "run_summary", "landed_flights"]
CASES = [
    ("classify_fetches", acquisition.CLASSIFY_FETCHES_SQL, ["attempt_id"]),
    ("acquisition_counts", acquisition.ACQUISITION_COUNTS_SQL, ["run_id"]),
    ("ingestion_month_history", acquisition.INGESTION_MONTH_HISTORY_SQL, ["year", "month"]),
    ("report_history_trend", checks.REPORT_HISTORY_TREND_SQL, ["run_id", "generated_at"]),
    ("month_axis_mismatch", versions.MONTH_AXIS_MISMATCH_SQL, ["month"]),
    ("cancellation_analysis", gold.CANCELLATION_ANALYSIS_SQL,
     ["year", "month", "reporting_airline", "cancellation_code"]),
    ("delay_chains", propagation.DELAY_CHAINS_SQL, propagation.LEG),
    ("missed_connections", propagation.MISSED_CONNECTIONS_SQL, ["year", "month", "airport"]),
]


def duckdb_rows(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).df()


def normalize(df, keys):
    out = df.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            series = out[col]
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
        elif out[col].dtype == object or pd.api.types.is_bool_dtype(out[col].dtype):
            out[col] = out[col].astype(object)
            present = out[col].dropna()
            if len(present) and isinstance(present.iloc[0], datetime.date):
                out[col] = pd.to_datetime(out[col]).astype("datetime64[us]")
            else:
                out[col] = out[col].where(out[col].notna(), None)
    return out.sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("name, sql, keys", CASES)
def test_job_matches_duckdb(spark, data_root, name, sql, keys):
    tables = os.path.join(data_root, "sf0.01")
    expected = normalize(duckdb_rows(tables, sql), keys)
    got = normalize(getattr(jobs, name)(spark, tables).toPandas(), keys)
    assert list(got.columns) == list(expected.columns)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False)


def test_correction_changes_match_duckdb_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    keys = ["ingest_year", "ingest_month", "reporting_airline"]
    kinds = ["changed", "added", "withdrawn"]
    expected = normalize(duckdb_rows(tables, corrections.CORRECTION_COUNTS_SQL), keys)
    got = jobs.correction_changes(spark, tables).groupBy(*keys).pivot("change", kinds).count().na.fill(0, kinds).toPandas()
    pd.testing.assert_frame_equal(normalize(got, keys), expected, check_dtype=False)
    assert expected["changed"].sum() > 0
