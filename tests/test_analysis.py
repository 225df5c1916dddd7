"""Delay chains, connections, corrections, change points and forecasts on hand-made flights."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators import bronze, change_points, corrections, propagation, quality
from tests.flights import flight, landed_frame


def clean(spark, rows):
    return quality.lowercase_columns(landed_frame(spark, rows))


def leg(number, clock, origin, dest, late=None, **changes):
    return flight(Flight_Number_Reporting_Airline=number, CRSDepTime=clock, Origin=origin, Dest=dest, LateAircraftDelay=late, **changes)


def test_delay_is_traced_to_the_flight_where_it_began(spark):
    rows = [leg(1, 600, "AAA", "BBB"), leg(2, 800, "BBB", "CCC", 0.0), leg(3, 1000, "CCC", "DDD", 20.0),
            leg(3, 1000, "CCC", "DDD", 20.0), leg(4, 1200, "DDD", "AAA", 15.0), leg(5, 1400, "XXX", "BBB", 9.0),
            # Another aircraft starts its day late, and two late legs belong to no known day.
            leg(6, 700, "AAA", "BBB", 5.0, Tail_Number="N2"), leg(7, 900, "BBB", "AAA", Tail_Number=None),
            leg(8, 950, "AAA", "CCC", 5.0, Tail_Number=None), leg(9, None, "AAA", "CCC", 5.0),
            leg(10, 1100, "DDD", "AAA", None, Cancelled=1.0)]
    found = {r.flight_number_reporting_airline: (r.root_flight_number, r.root_crsdeptime, r.links, r.connected)
             for r in propagation.delay_chains(clean(spark, rows)).collect()}
    assert found == {3: (2, 800, 1, True), 4: (2, 800, 2, True), 5: (2, 800, 3, False), 6: (None, None, None, None),
                     8: (None, None, None, None), 9: (None, None, None, None)}


def test_missed_connections_count_pairs_across_midnight(spark):
    def planned(clock, origin, dest, late=0.0, day=15, **changes):
        return flight(CRSDepTime=clock, Origin=origin, Dest=dest, CRSElapsedTime=60.0, DepDelay=late, ArrDelay=late,
                      FlightDate=date(2025, 1, day), **changes)
    rows = [planned(2200, "AAA", "HUB", 40.0), planned(2200, "AAA", "HUB", 40.0),
            planned(2330, "HUB", "BBB"), planned(30, "HUB", "CCC", day=16), planned(200, "HUB", "DDD", 5.0, day=16),
            planned(201, "HUB", "EEE", day=16), planned(2329, "HUB", "FFF"), planned(2400, "HUB", "GGG", Reporting_Airline="BB")]
    found = propagation.missed_connections(clean(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(2025, 1, "HUB", 6, 2, 33.33)]


def test_a_correction_lists_added_withdrawn_and_changed_flights(spark):
    old, new = datetime(2025, 2, 1), datetime(2025, 3, 1)
    def both(number, **changes):
        return [flight(Flight_Number_Reporting_Airline=number, file_modified=when, **changes) for when in (old, new)]
    rows = both(1) + [flight(Flight_Number_Reporting_Airline=1, file_modified=old)] + [
        flight(Flight_Number_Reporting_Airline=2, file_modified=old, ArrDelay=None),
        flight(Flight_Number_Reporting_Airline=2, file_modified=new, ArrDelay=9.0, TaxiIn=None),
        flight(Flight_Number_Reporting_Airline=3, file_modified=new), flight(Flight_Number_Reporting_Airline=3, file_modified=new),
        flight(Flight_Number_Reporting_Airline=4, file_modified=datetime(2025, 1, 1))]
    found = corrections.correction_changes(quality.lowercase_columns(bronze.bronze_rows(landed_frame(spark, rows)))).collect()
    got = sorted((r.flight_number_reporting_airline, r.change, r.changed_columns, r.old_arrdelay, r.new_arrdelay) for r in found)
    assert got == [(1, "withdrawn", None, 3.0, None), (2, "changed", ["taxiin", "arrdelay"], None, 9.0),
                   (3, "added", None, None, 3.0), (3, "added", None, None, 3.0)]


def test_change_points_find_planted_shifts_only():
    rng = np.random.default_rng(3)
    rows = rng.integers(400, 600, 300)
    steady = rng.binomial(rows, 0.02)
    assert change_points.stretches(rows, steady) == [(0, 300)]
    shifted = np.where((np.arange(300) >= 120) & (np.arange(300) < 200), rng.binomial(rows, 0.06), steady)
    found = change_points.stretches(rows, shifted)
    assert len(found) == 3 and abs(found[1][0] - 120) <= 1 and abs(found[2][0] - 200) <= 1
    assert change_points.stretches(rows, np.zeros(300, int)) == [(0, 300)]


def test_change_points_by_rule(spark, rules):
    first = date(2025, 1, 1)
    rows = [flight(FlightDate=first + timedelta(days=day), Distance=None if day >= 5 and k % 2 else 700.0)
            for day in range(10) for k in range(20)] + [flight(FlightDate=None)]
    scored = quality.score_rows(bronze.bronze_rows(landed_frame(spark, rows)), rules)
    found = {}
    for r in change_points.rejection_change_points(scored, rules).orderBy("from_date").collect():
        found.setdefault(r.code, []).append((r.from_date.day, r.to_date.day, r.scored_rows, r.violations, r.violation_pct))
    shifted = [(1, 5, 100, 0, 0.0), (6, 10, 100, 50, 50.0)]
    assert found.pop("ALL") == shifted
    assert list(found.values()).count(shifted) == 1 and list(found.values()).count([(1, 10, 200, 0, 0.0)]) == len(rules) - 1


def test_restated_scorecards(spark):
    schema = "year int, month int, reporting_airline string, flights long"
    then = spark.createDataFrame([(2025, 1, "AA", 5), (2025, 1, None, 3), (2025, 1, "CC", 1)], schema)
    now = spark.createDataFrame([(2025, 1, "AA", 5), (2025, 1, None, 4), (2025, 2, "AA", 9)], schema)
    found = {tuple(r) for r in corrections.restatements(then, now, ["flights"]).collect()}
    assert found == {(2025, 1, "AA", 5, 5, False), (2025, 1, None, 3, 4, True), (2025, 1, "CC", 1, None, False),
                     (2025, 2, "AA", None, 9, False)}


@pytest.fixture(scope="module")
def forecasts(spark, tables):
    return jobs.arrival_delay_forecast(spark, tables).cache()


def test_forecasts_beat_the_median_by_half(spark, tables, forecasts):
    flights = propagation.operated(jobs.Inputs(spark, tables).clean()).where("arrdelay is not null")
    past = flights.where("ingest_year || '-' || ingest_month <= '2025-05'")
    median = past.agg(F.median("arrdelay")).first()[0]
    error = forecasts.agg(F.avg(F.abs(F.col("arrdelay") - F.col("forecast_arr_delay"))), F.avg(F.abs(F.col("arrdelay") - median)),
                          F.count_if(F.col("forecast_arr_delay").isNull()), F.count(F.lit(1))).first()
    assert error[0] <= error[1] / 2 and error[2] == 0
    assert error[3] == flights.count() - past.count()
