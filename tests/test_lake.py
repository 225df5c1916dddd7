"""The monthly refresh over a small landing tree the test writes itself."""

import glob
import os
import shutil
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from contrail.operators import bronze, gold, quality, versions
from contrail.plans import gold_tables, refresh
from contrail.plans.lake import Lake, open_lake
from contrail.plans.reset import NothingLanded, compare_reset, reset_lake
from tests.flights import COLUMNS, flight, landed_frame

CSV_COLUMNS = [c for c in COLUMNS if c not in ("source_file", "file_modified")]


def write_csv(spark, root, rel_path, rows, modified):
    df = landed_frame(spark, rows).select(*CSV_COLUMNS)
    scratch = tempfile.mkdtemp(prefix="csv-")
    out = os.path.join(scratch, "out")
    (df.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    target = os.path.join(root, rel_path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    shutil.copyfile(glob.glob(os.path.join(out, "part-*.csv"))[0], target)
    os.utime(target, (modified.timestamp(), modified.timestamp()))
    return target


def month_rows(y, m, n, **changes):
    return [flight(Year=y, Month=m, FlightDate=date(y, m, 1 + i % 28), DayofMonth=1 + i % 28,
                   Flight_Number_Reporting_Airline=i, ArrDelay=float(i % 40 - 10), **changes)
            for i in range(n)]


def expected_layers(spark, root, rules):
    """Batch computation of what the lake should hold, from the files as they are now."""
    landed = (spark.read.option("header", True).schema(landed_frame(spark, []).select(*CSV_COLUMNS).schema)
              .option("recursiveFileLookup", True).csv(root)
              .select("*", F.col("_metadata.file_path").alias("source_file"),
                      F.col("_metadata.file_modification_time").alias("file_modified")))
    latest = versions.keep_latest_batch(bronze.bronze_rows(landed))
    return quality.score_rows(latest, rules)


def test_refresh_stream_rerun_replace_and_incremental_gold(spark, rules):
    root = tempfile.mkdtemp(prefix="landing-")
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    t1 = datetime(2025, 3, 16, 7)
    write_csv(spark, root, "year=2025/month=01/flights_2025_01.csv", month_rows(2025, 1, 30), t1)
    write_csv(spark, root, "year=2025/month=02/flights_2025_02.csv",
              month_rows(2025, 2, 25) + month_rows(2025, 2, 3, Distance=None), t1)
    write_csv(spark, root, "stray.csv", month_rows(2025, 2, 4), t1)

    first = refresh.run_refresh(spark, root, lake, rules)
    schema = refresh.bronze_stream.infer_landing_schema(spark, root, lake.landing_schema)
    assert refresh.read_bronze(spark, lake, schema).count() == 58
    assert first.bronze_batches[0]["partition_failed"] == 4

    again = refresh.run_refresh(spark, root, lake, rules)
    assert again.bronze_batches == [] and again.silver_batches == []
    assert refresh.read_bronze(spark, lake, schema).count() == 58

    # The February file is replaced in place by a smaller, corrected delivery.
    write_csv(spark, root, "year=2025/month=02/flights_2025_02.csv", month_rows(2025, 2, 20),
              datetime(2025, 4, 2, 9))
    third = refresh.run_refresh(spark, root, lake, rules)
    assert len(third.reloaded) == 1 and third.rebuilt_months == [("2025", "02")]
    assert refresh.read_bronze(spark, lake, schema).count() == 78

    expected = expected_layers(spark, root, rules)
    clean = refresh.read_silver(spark, lake, schema, "clean")
    rejected = refresh.read_silver(spark, lake, schema, "rejected")
    assert clean.count() == quality.clean_rows(expected).count() == 50
    assert rejected.count() == 0

    for name in gold.MONTHLY_TABLES + ("monthly_trend",):
        full = gold.BUILDERS[name](quality.clean_rows(expected)) if name != "monthly_trend" else \
            gold.monthly_trend(gold.airline_monthly_kpi(quality.clean_rows(expected)))
        stored = gold_tables.read_gold(spark, lake, name, full.columns, full.schema)
        assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0, name

    events = spark.read.parquet(lake.ops("pipeline_events"))
    assert events.where("event_type = 'planning_information'").count() == 8


def test_a_full_reset_reads_only_what_the_tree_holds_now(spark, rules, tmp_path):
    root, lake = f"{tmp_path}/landing", open_lake(spark, f"{tmp_path}/lake")
    january, february = (f"year=2025/month=0{m}/flights_2025_0{m}.csv" for m in (1, 2))
    write_csv(spark, root, january, month_rows(2025, 1, 9) + month_rows(2025, 1, 2, Distance=None), datetime(2025, 3, 1))
    refresh.run_refresh(spark, root, lake, rules)
    write_csv(spark, root, january, month_rows(2025, 1, 5), datetime(2025, 4, 1))
    write_csv(spark, root, february, month_rows(2025, 2, 4), datetime(2025, 4, 1))

    os.makedirs(f"{tmp_path}/nothing")
    for empty in ("nothing", "missing"):
        with pytest.raises(NothingLanded):
            reset_lake(spark, f"{tmp_path}/{empty}", lake, rules)
    assert open_lake(spark, lake.root) == lake

    fresh = reset_lake(spark, root, lake, rules)
    assert open_lake(spark, lake.root) == fresh != lake
    assert {tuple(r) for r in compare_reset(spark, lake, fresh).collect()} == {("2025", "01", 11, 5, 5, 0), ("2025", "02", 0, 4, 4, 0)}
    flights = [gold_tables.read_gold(spark, version, "airline_monthly_kpi").agg(F.sum("total_flights")).first()[0]
               for version in (lake, fresh)]
    assert flights == [9, 9]
