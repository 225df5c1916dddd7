from datetime import date, datetime

from contrail.operators import checks


def month_counts(spark, rows):
    """Per-month clean/rejected counts as month_quality would give them."""
    data = [(f"{m.year:04d}", f"{m.month:02d}", c, r, datetime(m.year, m.month, 20)) for m, c, r in rows]
    df = spark.createDataFrame(data, "ingest_year string, ingest_month string, clean_rows long, "
                                     "rejected_rows long, last_clean_ingest timestamp")
    from contrail.functions.columns import month_start, pct
    from pyspark.sql import functions as F
    return (df.withColumn("month", month_start("ingest_year", "ingest_month"))
            .withColumn("rejected_pct", pct("rejected_rows", F.col("clean_rows") + F.col("rejected_rows"))))


def test_rejection_rate_threshold(spark):
    at_limit = month_counts(spark, [(date(2025, 1, 1), 9500, 500)])
    assert checks.rejection_rate(at_limit, checks.chosen_month(at_limit)).first().severity == "INFO"
    above = month_counts(spark, [(date(2025, 1, 1), 9499, 501)])
    row = checks.rejection_rate(above, checks.chosen_month(above)).first()
    assert (row.rejected_pct, row.severity) == (5.01, "ERROR")


def test_drift_against_up_to_six_prior_months(spark):
    rows = [(date(2024, m, 1), 99, 1) for m in range(1, 9)] + [(date(2024, 9, 1), 98, 2)]
    q = month_counts(spark, rows)
    row = checks.rejection_drift(q, checks.chosen_month(q)).first()
    assert (row.prior_months, row.trailing_avg, row.drift, row.severity) == (6, 1.0, 1.0, "INFO")
    q2 = month_counts(spark, rows[:-1] + [(date(2024, 9, 1), 9799, 201)])
    assert checks.rejection_drift(q2, checks.chosen_month(q2)).first().severity == "WARN"
    single = month_counts(spark, [(date(2024, 1, 1), 9, 1)])
    assert checks.rejection_drift(single, checks.chosen_month(single)).count() == 0


def test_coverage_gap_in_december(spark):
    data = [("2024", "11", 5), ("2025", "01", 5), ("2025", "02", 5)]
    df = spark.createDataFrame(data, "ingest_year string, ingest_month string, rows long")
    from contrail.functions.columns import month_start
    months = df.withColumn("month", month_start("ingest_year", "ingest_month"))
    assert [r.month for r in checks.coverage_gaps(months).collect()] == [date(2024, 12, 1)]
    fresh = checks.freshness(months, date(2025, 6, 16)).first()
    assert (fresh.months_behind, fresh.severity) == (2, "WARN")


def kpi(spark, volumes, carriers=("AA",)):
    rows = [(d.year, d.month, c, n) for d, n in volumes for c in carriers]
    return spark.createDataFrame(rows, "year int, month int, reporting_airline string, total_flights long")


def test_volume_thresholds(spark):
    history = [(date(2025, m, 1), 100) for m in range(1, 7)]
    for last, severity in ((70, "WARN"), (60, "ERROR"), (71, "INFO"), (140, "ERROR")):
        row = checks.volume_anomaly(kpi(spark, history + [(date(2025, 7, 1), last)])).first()
        assert row.severity == severity, last
    short = checks.volume_anomaly(kpi(spark, [(date(2025, 1, 1), 100)])).first()
    assert (short.month, short.flights, short.severity) == (None, 1, "INFO")


def test_carrier_dropouts_across_a_gap(spark):
    df = kpi(spark, [(date(2025, 1, 1), 5)], ("AA", "BB", "bb")).unionByName(
        kpi(spark, [(date(2025, 3, 1), 5)], ("AA", "BB")))
    assert [r.reporting_airline for r in checks.carrier_dropouts(df).collect()] == ["bb"]


def test_report_history_newest_by_time_not_run_id(spark):
    schema = ("run_id string, generated_at timestamp, section string, seq int, severity string, "
              "severity_rank int, metric string, value string, detail string")
    t1, t2 = datetime(2025, 9, 1), datetime(2025, 10, 1)
    rows = [("r1", t1, "1. Verdict", 0, "ERROR", 3, "Run verdict", "FAIL", None)]
    rows += [("r1", t2, "2. Acquisition", i, "INFO", 1, f"m{i}", "1", None) for i in range(105)]
    rows += [("r1", t2, "8. Volume", 105, "WARN", 2, "late", "1", None)]
    history = spark.createDataFrame(rows, schema)
    assert checks.latest_report(history).count() == 100
    cond = checks.alert_condition(history).first()
    assert (cond.max_rank, cond.alert) == (1, False)
    alert = checks.report_alert(history).first()
    assert (alert.rows_total, alert.max_rank, alert.alert) == (106, 1, False)
    trend = {r.generated_at: r for r in checks.report_history_trend(history).collect()}
    assert trend[t2].is_latest and not trend[t1].is_latest and trend[t1].error_rows == 1
