"""One table of flights, kept up to date by merging deliveries.

A flight is named by its calendar day, carrier, number and airports. Its newest
record wins, and a flight missing from a newer delivery stays. The table is
partitioned by the flight's own year and month; a merge rewrites only the months
that the delivery holds, as new partitions that readers prefer. Merging a
delivery again, or deliveries in another order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.gold_tables import new_refresh_id, store_months
from contrail.plans.lake import current_gold, read_partitioned

FLIGHT_KEY = ["year", "month", "dayofmonth", "reporting_airline", "flight_number_reporting_airline", "origin", "dest"]
# In order of weight when records of one delivery time differ; NULL is lowest.
RECORD = ["file_modified", "cancelled", "diverted", "arrdelay", "depdelay"]
SCHEMA = (
    "year int, month int, dayofmonth int, reporting_airline string, flight_number_reporting_airline int, "
    "origin string, dest string, cancelled double, diverted double, arrdelay double, depdelay double, "
    "file_modified timestamp, delivered array<timestamp>, refresh string")


def newest_records(records: DataFrame) -> DataFrame:
    """One row per flight: its newest record and the distinct times of all its deliveries.

    ``records`` carries ``delivered``, the delivery times each row stands for.
    A flight's times number at most the deliveries of its month.
    """
    return (records.groupBy(*FLIGHT_KEY)
            .agg(F.max(F.struct(*RECORD)).alias("newest"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("delivered")))).alias("delivered"))
            .select(*FLIGHT_KEY, "newest.*", "delivered"))


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The merged flights as readers see them; ``versions`` counts the delivery times seen."""
    stored = read_partitioned(spark, path, SCHEMA)
    stored = spark.createDataFrame([], SCHEMA) if stored is None else current_gold(stored, None)
    return stored.withColumn("versions", F.size("delivered"))


def merge_delivery(spark: SparkSession, path: str, clean: DataFrame) -> None:
    """Merge clean flight rows into the table at ``path``."""
    new = clean.select(*FLIGHT_KEY, *RECORD, F.array("file_modified").alias("delivered"))
    months = new.select(F.col("year").alias("new_year"), F.col("month").alias("new_month")).distinct()
    stored = read_flights(spark, path)
    touched = stored.join(months, [stored["year"].eqNullSafe(months["new_year"]),
                                   stored["month"].eqNullSafe(months["new_month"])], "left_semi")
    merged = newest_records(newest_records(new).unionByName(touched.select(*FLIGHT_KEY, *RECORD, "delivered")))
    store_months(merged, path, new_refresh_id())
