"""Landed files with new layouts and with values that do not fit; all files are made up for the tests."""

import pytest

from contrail.operators.bronze import flight_date_expectation
from contrail.plans import refresh
from contrail.plans.lake import Lake
from contrail.sources.layouts import approve_layout
from contrail.streaming import bronze

SCHEMA = "FlightDate date, Origin string, DepTime int"


@pytest.fixture
def landing(spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake")
    bronze.store_landing_schema(spark, spark.createDataFrame([], SCHEMA).schema, lake.landing_schema)

    def land(month, *lines):
        folder = tmp_path / f"landing/year=2025/month={month:02d}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "flights.csv").write_text("\n".join(lines) + "\n")
    return f"{tmp_path}/landing", lake, land


def stored(spark, lake, *columns):
    layouts = bronze.read_layouts(spark, lake.landing_schema)
    return sorted(map(tuple, refresh.read_bronze(spark, lake, layouts.schema).select(*columns).collect()), key=str)


def test_values_that_do_not_fit_are_kept(spark, landing):
    root, lake, land = landing
    land(1, "FlightDate,Origin,DepTime", "2025-01-02,AAA,0915", "02.01.2025,,9h", "2025-01-03,BBB,", "2025-01-04,CCC,5,extra",
         ',"",9h')
    for _ in range(2):
        refresh.refresh_bronze(spark, root, lake, None)
        found = bronze.quarantined_values(spark, lake).select("column_name", "raw_value", "row_count").collect()
        assert sorted(map(tuple, found)) == [("DepTime", "9h", 2), ("FlightDate", "02.01.2025", 1), ("field 4", "extra", 1)]
    assert stored(spark, lake, "Origin", "DepTime") == [("", None), ("AAA", 915), ("BBB", None), ("CCC", 5), (None, None)]


def test_a_new_layout_waits_for_approval(spark, landing):
    root, lake, land = landing
    land(1, "FlightDate,Origin,DepTime", "2025-01-02,AAA,915")
    land(2, "DepTime,Gate,FlightDate", "930,7,2025-02-02")
    for _ in range(2):
        with pytest.raises(bronze.HeaderDriftError) as stopped:
            refresh.refresh_bronze(spark, root, lake, None)
        message = str(stopped.value)
        assert all(f"{change} column {name}" in message for change, name in
                   (("removed", "Origin"), ("added", "Gate"), ("moved", "DepTime"), ("moved", "FlightDate")))
        assert stored(spark, lake, "Origin", "DepTime") == [("AAA", 915)]
    approve_layout(spark, lake.landing_schema, ["DepTime", "Gate", "FlightDate"], {"Gate": "int"})
    _, _, loaded = refresh.refresh_bronze(spark, root, lake, None)
    assert len(loaded) == 1
    both = [("AAA", 915, None, "01"), (None, 930, 7, "02")]
    assert stored(spark, lake, "Origin", "DepTime", "Gate", "ingest_month") == both
    land(3, "DepTime,Gate,FlightDate", "945,8,2025-03-02")
    _, _, loaded = refresh.refresh_bronze(spark, root, lake, None)
    assert loaded == [] and len(stored(spark, lake, "Gate")) == 3
    with pytest.raises(ValueError):
        approve_layout(spark, lake.landing_schema, ["Gate", "Gate"])


def test_the_schema_is_inferred_once_from_all_files(spark, tmp_path):
    for month, line in ((1, "2025-01-02,N1,915,3"), (2, "2025-02-02,,,2.5")):
        folder = tmp_path / f"landing/year=2025/month={month:02d}"
        folder.mkdir(parents=True)
        (folder / "flights.csv").write_text(f"FlightDate,Tail,DepTime,Delay\n{line}\n")
    (tmp_path / "landing/notes.txt").write_text("not a landed file\n")
    store = f"{tmp_path}/schemas/landing.json"
    schema = bronze.infer_landing_schema(spark, f"{tmp_path}/landing", store)
    assert [tuple(r) for r in bronze.schema_table(spark, schema).orderBy("position").collect()] == [
        (1, "FlightDate", "date"), (2, "Tail", "string"), (3, "DepTime", "int"), (4, "Delay", "double")]
    (tmp_path / "landing/year=2025/month=02/flights.csv").write_text("Other\n1\n")
    assert bronze.infer_landing_schema(spark, f"{tmp_path}/landing", store) == schema


def test_rows_without_a_flight_date_are_counted(spark):
    rows = spark.createDataFrame([("2025-01-02",), (None,), (None,)], "FlightDate string")
    assert flight_date_expectation(rows).first()[1:3] == (1, 2)
    assert flight_date_expectation(rows.limit(0)).first()[1:3] == (0, 0)
