"""Ratings before and after an edit of the on-time definition."""

from contrail import jobs
from contrail.operators import gold


def test_ratings_differ_exactly_where_flights_were_15_minutes_late(spark, tables):
    edited = gold.read_definitions()
    edited["airline_monthly_kpi"] = edited["airline_monthly_kpi"].replace(
        "arrdelay <= 15) AS on_time", "arrdelay < 15) AS on_time")
    found = jobs.redefined_ratings(spark, tables, edited).collect()
    late = jobs.Inputs(spark, tables).clean().where("arrdelay = 15 AND cancelled = 0 AND diverted = 0")
    expected = {tuple(r) for r in late.select("year", "month", "reporting_airline").distinct().collect()}
    assert expected and expected == {
        (r.year, r.month, r.reporting_airline) for r in found if r.on_time_pct_before != r.on_time_pct_after}
    assert all(r.on_time_pct_after <= r.on_time_pct_before for r in found if r.on_time_pct_before is not None)
