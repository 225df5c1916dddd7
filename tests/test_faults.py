"""Cases in which rows, months or ranks were lost: equal file times, damaged archives, large groups."""

import io
import random
import zipfile
from datetime import date, datetime

from pyspark.sql import functions as F

from contrail.operators import audits, percentiles
from contrail.plans import acquisition, lake


def test_two_files_of_one_month_with_equal_times_both_stay(spark):
    old, new = datetime(2025, 2, 1), datetime(2025, 3, 1)
    rows = [("a.csv", new)] * 3 + [("b.csv", new)] * 2 + [("a.csv", old)] * 4
    bronze = (spark.createDataFrame(rows, "source_file string, file_modified timestamp")
              .select("*", F.lit("2025").alias("ingest_year"), F.lit("01").alias("ingest_month"),
                      lake.file_version().alias("file_version")))
    found = bronze.where(lake.is_current(bronze)).groupBy("source_file", "file_modified").count().collect()
    assert {(r.source_file, r.file_modified, r["count"]) for r in found} == {("a.csv", new, 3), ("b.csv", new, 2)}


def test_percentiles_are_exact_for_many_distinct_delays(spark):
    delays = list(range(9000))
    random.Random(1).shuffle(delays)
    clean = spark.createDataFrame([(2025, 1, "XX", "A", "B", 0.0, 0.0, float(d)) for d in delays],
                                  "year int, month int, reporting_airline string, origin string, dest string, "
                                  "cancelled double, diverted double, arrdelay double").repartition(16)
    row = percentiles.arrival_delay_percentiles(clean).first()
    assert [row[f"p{p}"] for p in percentiles.CARRIER_PERCENTILES] == [90 * p - 1 for p in percentiles.CARRIER_PERCENTILES]
    assert percentiles.route_delay_percentiles(clean).first().p90 == 8099


def archive_of(text):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("flights.csv", text)
    return content.getvalue()


def test_damaged_member_is_not_published_and_keeps_the_good_file(tmp_path):
    good = archive_of("".join(f"{i},{i * 7919 % 1000}\n" for i in range(5000)))
    path, root = "/x/ontime_2025_6.zip", str(tmp_path)
    landed = acquisition.land_archive(path, len(good), good, root, 1000)
    assert (landed["status"], landed["month"]) == ("landed", date(2025, 6, 1))
    # Bytes of the member are overwritten on purpose; the archive's listing stays readable.
    damaged = good[:2000] + b"\xff" * 400 + good[2400:]
    assert acquisition.land_archive(path, len(damaged), damaged, root, 1000)["status"] == "not_published"
    files = [p for p in tmp_path.rglob("*") if p.is_file()]
    assert [p.name for p in files] == ["flights_2025_06.csv"] and files[0].read_text().startswith("0,0\n1,919\n")
    assert acquisition.land_archive("/x/notes.zip", len(good), good, root, 1000)["status"] == "failed"


def test_carrier_trend_compares_with_the_previous_month_that_has_flights(spark):
    rows = spark.createDataFrame([(2025, 1, "XX", 5, 1.0, 9.0), (2025, 4, "XX", 6, 3.0, 4.0), (None, 2, "XX", 1, 0.0, 0.0),
                                  (2025, 1, "xx", 5, 7.0, 7.0)],
                                 "year int, month int, reporting_airline string, operated_flights long, p50 double, p90 double")
    found = {(r.year, r.month, r.reporting_airline): (r.prev_p50, r.prev_p90, r.p50_change, r.p90_change)
             for r in percentiles.carrier_percentile_trend(rows).collect()}
    assert found == {(None, 2, "XX"): (None,) * 4, (2025, 1, "XX"): (0.0, 0.0, 1.0, 9.0),
                     (2025, 4, "XX"): (1.0, 9.0, 2.0, -5.0), (2025, 1, "xx"): (None,) * 4}


def test_rule_first_seen_takes_the_earliest_of_equal_peaks(spark):
    rows = spark.createDataFrame([(date(2025, m, 1), code, n) for m, code, n in
                                  [(3, "DQ01", 4), (2, "DQ01", 4), (5, "DQ01", 1), (4, "DQ02", 2)]],
                                 "month date, code string, violations long")
    found = {tuple(r) for r in audits.rule_first_seen(rows).collect()}
    assert found == {("DQ01", date(2025, 2, 1), date(2025, 5, 1), date(2025, 2, 1), 4),
                     ("DQ02", date(2025, 4, 1), date(2025, 4, 1), date(2025, 4, 1), 2)}
