"""Storing many rows: they are neither shuffled nor sorted on their way into the lake."""

from datetime import datetime

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import lake
from tests.flights import flight, landed_frame


def executed_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_deliveries_leave_landed_lines_where_they_are(spark, tmp_path):
    first, second = datetime(2025, 2, 1), datetime(2025, 3, 1)
    rows = [flight(file_modified=first), flight(file_modified=second, ArrDelay=9.0),
            flight(source_file="/landing/stray.csv", file_modified=second)]
    landed_frame(spark, rows).write.parquet(f"{tmp_path}/landed_flights.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        early, late = jobs.Inputs(spark, str(tmp_path)).deliveries()
        assert all("SortMergeJoin" not in executed_plan(frame) for frame in (early, late))
        assert sorted((r.source_file, r.ArrDelay) for r in early.collect()) == [
            ("/landing/stray.csv", 3.0), ("/landing/year=2025/month=01/flights_2025_01.csv", 3.0)]
        assert [r.ArrDelay for r in late.collect()] == [9.0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_partitions_are_written_without_sorting_rows(spark, tmp_path, monkeypatch):
    during = []
    write = DataFrameWriter.parquet

    def watched(self, *args, **options):
        during.append(int(spark.conf.get(lake.OPEN_FILES)))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(lake.OPEN_FILES, None)
    many = 2 * lake.OPEN_FILES_A_TASK
    rows = spark.range(0, 10 * many, 1, 1).withColumn("part", F.col("id") % many)
    lake.write_partitions(rows, f"{tmp_path}/table", ["part"])
    assert during == [lake.OPEN_FILES_A_TASK]
    assert spark.conf.get(lake.OPEN_FILES, None) == before
    stored = spark.read.parquet(f"{tmp_path}/table")
    assert stored.count() == 10 * many and stored.where(F.col("part") == F.col("id") % many).count() == 10 * many


def test_writes_are_recorded_without_sorting_rows(spark, tmp_path, monkeypatch):
    recorded = []
    monkeypatch.setattr(lake, "write_partitions", lambda df, *_: recorded.append(executed_plan(df)))
    home = lake.Lake(str(tmp_path))
    rows = landed_frame(spark, [flight(file_modified=datetime(2025, 2, 1))]).withColumns({
        "ingest_year": F.lit("2025"), "ingest_month": F.lit("01"), "file_version": lake.file_version(), "batch": F.lit("t0")})
    rows.write.partitionBy(*lake.LAYER_PARTITIONS).parquet(home.bronze)
    lake.record_batch(spark, home, "bronze", "t0", rows.schema)
    assert "HashAggregate" in recorded[0] and "SortAggregate" not in recorded[0]
