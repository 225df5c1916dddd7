"""Jobs over the smallest input tables: invariants and brute-force checks."""

import math

from pyspark.sql import functions as F

from contrail import jobs


def test_gold_tables_agree_with_each_other(spark, tables):
    checks = {r.check_name: r.violations for r in jobs.gold_consistency_checks(spark, tables).collect()}
    assert checks == {"airport_double_count": 0, "route_totals": 0, "cancellation_totals": 0, "haul_bands": 0}


def test_silver_is_a_disjoint_split_of_latest_bronze(spark, tables):
    row = jobs.reconciliation(spark, tables).first()
    assert row.unaccounted == 0 and row.bronze_rows == row.clean_rows + row.rejected_rows


def test_latest_version_keeps_only_the_newest_file(spark, tables):
    batches = jobs.ingestion_batches(spark, tables)
    newest = batches.groupBy("ingest_year", "ingest_month").agg(F.max("file_modified").alias("m"))
    expected = batches.join(newest, ["ingest_year", "ingest_month"]).where(F.col("file_modified") == F.col("m"))
    assert jobs.keep_latest_batch(spark, tables).count() == expected.agg(F.sum("row_count")).first()[0]


def exact_percentile(values, share):
    ordered = sorted(values)
    rank = math.ceil(share * len(ordered) - 1e-9)
    return ordered[max(rank, 1) - 1]


def test_percentiles_match_brute_force(spark, tables):
    clean = jobs.Inputs(spark, tables).clean()
    operated = clean.where("cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL")
    groups = {}
    for r in operated.select("year", "month", "reporting_airline", "arrdelay").collect():
        groups.setdefault((r.year, r.month, r.reporting_airline), []).append(r.arrdelay)
    for r in jobs.arrival_delay_percentiles(spark, tables).collect():
        values = groups[(r.year, r.month, r.reporting_airline)]
        assert r.operated_flights == len(values)
        for p in (25, 50, 75, 90, 99):
            assert getattr(r, f"p{p}") == exact_percentile(values, p / 100)


def test_output_columns_of_core_jobs(spark, tables):
    kpi = jobs.airline_monthly_kpi(spark, tables)
    assert len(kpi.columns) == 31 and kpi.columns[:3] == ["year", "month", "reporting_airline"]
    assert len(jobs.monthly_trend(spark, tables).columns) == 42
    assert len(jobs.route_summary(spark, tables).columns) == 22
    assert len(jobs.airport_daily_ops(spark, tables).columns) == 18
    scored = jobs.score_rows(spark, tables)
    assert scored.columns[-3:] == ["ingest_year", "ingest_month", "rejection_reason"]


def test_streamed_silver_scores_every_bronze_row_once(spark, tables):
    streamed = jobs.silver_stream_incremental(spark, tables)
    batch = jobs.score_rows(spark, tables)
    cols = [c for c in batch.columns]
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0


def test_gold_build_materializes_eight_tables(spark, tables):
    counts = {r.table_name: r.row_count for r in jobs.gold_build(spark, tables).collect()}
    assert len(counts) == 8
    assert counts["airline_monthly_kpi"] == jobs.airline_monthly_kpi(spark, tables).count()
    assert counts["monthly_trend"] == counts["airline_monthly_kpi"]
