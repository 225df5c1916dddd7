"""Editing a Gold definition rebuilds that table and its readers alone."""

from contrail.plans import gold_tables
from contrail.plans.lake import Lake, read_partitioned

OLD = {
    "flights": "SELECT year, month, COUNT(*) AS n FROM {clean} GROUP BY year, month",
    "other": "SELECT year, month, MAX(delay) AS delay FROM {clean} GROUP BY year, month",
    "doubled": "SELECT year, month, 2 * n AS n FROM {flights}",
    "quadrupled": "SELECT year, month, 2 * n AS n FROM {doubled}",
}


def rows(spark, lake, name):
    return {tuple(r) for r in gold_tables.read_gold(spark, lake, name).select("month", "n").collect()}


def test_an_edit_reaches_every_reader_and_empties_months(spark, tmp_path):
    clean = spark.createDataFrame([(2025, 1, 5), (2025, 1, 50), (2025, 2, 50)], "year int, month int, delay int")
    lake = Lake(f"{tmp_path}/lake")
    gold_tables.materialize_sql(spark, OLD, clean, lake)
    assert rows(spark, lake, "quadrupled") == {(1, 8), (2, 4)}
    edited = OLD | {"flights": OLD["flights"].replace("GROUP", "WHERE delay < 15 GROUP")}
    rebuilt = gold_tables.redefine_gold(spark, OLD, edited, clean, lake)
    assert {tuple(r) for r in rebuilt.collect()} == {("flights", 1), ("doubled", 1), ("quadrupled", 1)}
    assert rows(spark, lake, "quadrupled") == {(1, 4)}
    assert read_partitioned(spark, lake.gold("other")).select("refresh").distinct().count() == 1
    last = edited | {"quadrupled": "SELECT year, month, 5 * n AS n FROM {doubled}"}
    assert gold_tables.redefine_gold(spark, edited, last, clean, lake).count() == 1
    assert rows(spark, lake, "quadrupled") == {(1, 10)}
