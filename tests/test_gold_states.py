"""Gold tables added up from states equal those built from all flights."""

from datetime import datetime

import pytest

from contrail.operators import gold, gold_states
from contrail.plans import refresh, states
from contrail.plans.lake import Lake
from contrail.session import new_work_dir
from contrail.sources.tables import read_table
from contrail.streaming import bronze as bronze_stream
from tests.flights import flight, landed_frame


def same_rows(found, expected):
    assert found.dtypes == expected.dtypes
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def landed(spark, month, modified, delays, **changes):
    path = f"/landing/year=2025/month={month:02d}/flights.csv"
    return landed_frame(spark, [flight(Month=month, ArrDelay=d, DepDelay=d, source_file=path, file_modified=modified, **changes)
                                for d in delays])


@pytest.mark.parametrize("name", gold_states.BUILDERS)
def test_tables_from_states_equal_those_from_flights(spark, tables, rules, name):
    from contrail.operators import bronze, quality, versions

    latest = versions.keep_latest_batch(bronze.bronze_rows(read_table(spark, tables, "landed_flights")))
    clean = quality.clean_rows(quality.score_rows(latest, rules)).persist()
    parts = gold_states.flight_states(clean, ["ingest_year", "ingest_month"])
    same_rows(gold_states.BUILDERS[name](parts), gold.BUILDERS[name](clean))
    clean.unpersist()


def test_odd_flights(spark):
    """Null labels and delays, cancelled and diverted flights, and a month of only cancelled ones."""
    cancelled = dict(Cancelled=1.0, ArrTime=None, DepTime=None)
    rows = (landed(spark, 1, None, [0.0, 15.0, 16.0, 120.0, 121.0, None, -0.0, 7.5], OriginCityName=None)
            .union(landed(spark, 1, None, [None, None], **cancelled)).union(landed(spark, 1, None, [3.0], Diverted=1.0))
            .union(landed(spark, 2, None, [None], DestStateName=None, Distance=1500.0, **cancelled))
            .union(landed(spark, 1, None, [1.0, 2.0], Reporting_Airline="BB", Distance=499.0)))
    clean = rows.toDF(*[c.lower() for c in rows.columns])
    for name, build in gold_states.BUILDERS.items():
        same_rows(build(gold_states.flight_states(clean, [])), gold.BUILDERS[name](clean))
        assert build(gold_states.flight_states(clean.limit(0), [])).count() == 0


def test_a_correction_reads_its_own_write_only(spark, rules):
    lake = Lake(new_work_dir(spark, "states"))
    first = landed(spark, 1, datetime(2025, 3, 1), [1.0, 20.0, 90.0]).union(landed(spark, 2, datetime(2025, 3, 1), [5.0, 6.0]))
    schema = bronze_stream.landing_columns(first.schema)
    taken = []
    for number, delivery in enumerate((first, landed(spark, 1, datetime(2025, 4, 1), [2.0, 2.0]))):
        bronze_stream.write_bronze_batch(delivery, lake, f"t{number}")
        refresh.refresh_silver(spark, lake, schema, rules, None)
        taken.append(states.update_states(spark, lake, schema))
    assert taken == [["s000000"], ["s000001"]] and states.update_states(spark, lake, schema) == []
    clean = refresh.read_silver(spark, lake, schema, "clean")
    for name, build in gold_states.BUILDERS.items():
        same_rows(build(states.read_states(spark, lake, schema)), gold.BUILDERS[name](clean))
    assert {(r.month, r.total_flights) for r in gold_states.airline_monthly_kpi(states.read_states(spark, lake, schema)).collect()} \
        == {(1, 2), (2, 2)}
