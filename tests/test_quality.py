from datetime import datetime

import pytest

from contrail.operators import bronze, quality
from tests.flights import flight, landed_frame

T0 = datetime(2025, 3, 1)


def reasons(spark, rules, **changes):
    df = bronze.bronze_rows(landed_frame(spark, [flight(file_modified=T0, **changes)]))
    return quality.score_rows(df, rules).first().rejection_reason


@pytest.mark.parametrize("changes, code", [
    (dict(Month=None), "DQ01"), (dict(DayofMonth=None), "DQ01"),
    (dict(Reporting_Airline=None), "DQ02"), (dict(Dest=None), "DQ03"), (dict(Distance=None), "DQ04"),
    (dict(Month=0), "DQ05"), (dict(Month=13), "DQ05"), (dict(DayofMonth=32), "DQ06"),
    (dict(Distance=0.0), "DQ07"), (dict(DepDelay=-61.0), "DQ08"), (dict(DepDelay=1441.0), "DQ08"),
    (dict(ArrDelay=1441.0), "DQ09"), (dict(DepTime=-1), "DQ10"), (dict(ArrTime=2401), "DQ10"),
    (dict(Cancelled=1.0, DepTime=None, ArrDelay=None), "DQ11"),
    (dict(Cancelled=1.0, ArrTime=None), "DQ12"), (dict(DepTime=None), "DQ13"),
    (dict(AirTime=119.0, ActualElapsedTime=118.0), "DQ14"), (dict(Dest="AAA"), "DQ15"),
])
def test_each_rule_fires_alone(spark, rules, changes, code):
    reason = reasons(spark, rules, **changes)
    assert reason is not None and reason.startswith(code) and "|" not in reason


@pytest.mark.parametrize("changes", [
    dict(), dict(DepDelay=-60.0), dict(DepDelay=1440.0), dict(ArrDelay=-60.0), dict(ArrDelay=1440.0),
    dict(DepTime=0), dict(ArrTime=2400), dict(DepTime=1275), dict(Month=2, DayofMonth=31),
    dict(AirTime=118.0, ActualElapsedTime=118.0), dict(Cancelled=None), dict(FlightDate=None),
    dict(DepTimeBlk=None), dict(Year=None),
])
def test_boundaries_and_null_conditions_stay_clean(spark, rules, changes):
    assert reasons(spark, rules, **changes) is None


def test_several_rules_join_in_rule_order(spark, rules):
    reason = reasons(spark, rules, Reporting_Airline=None, Dest="AAA", Distance=0.0)
    assert reason == "DQ02: Null airline | DQ07: Non-positive distance | DQ15: Origin equals destination"


def test_missing_partition_is_dropped_and_counted(spark):
    rows = [flight(file_modified=T0), flight(file_modified=T0, source_file="/landing/stray.csv"),
            flight(file_modified=T0, source_file="/landing/year=2025/month=1/f.csv")]
    landed = landed_frame(spark, rows)
    assert bronze.bronze_rows(landed).count() == 1
    exp = bronze.partition_expectation(landed).first()
    assert (exp.passed_records, exp.failed_records, exp.action) == (1, 2, "drop")


def test_lineage_is_null_never_empty(spark):
    df = landed_frame(spark, [flight(file_modified=T0, source_file="/x/year=20/month=01/f.csv")])
    row = bronze.add_lineage(df).first()
    assert row.ingest_year is None and row.ingest_month == "01"


def test_clean_and_rejected_partition_the_rows(spark, rules):
    rows = [flight(file_modified=T0), flight(file_modified=T0, Distance=None), flight(file_modified=T0)]
    scored = quality.score_rows(bronze.bronze_rows(landed_frame(spark, rows)), rules)
    assert quality.clean_rows(scored).count() == 2
    assert quality.rejected_rows(scored).count() == 1
    assert scored.columns == [c.lower() for c in scored.columns]


def test_lowercase_columns_keeps_values(spark):
    df = landed_frame(spark, [flight(file_modified=T0, Tail_Number=" n1 ")])
    out = quality.lowercase_columns(df)
    assert out.columns == [c.lower() for c in df.columns]
    assert out.first().tail_number == " n1 "
