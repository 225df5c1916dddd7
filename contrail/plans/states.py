"""Keeping the partial sums behind Gold tables up to date.

States lie beside Silver, partitioned like it by file version and write. Only
clean rows of writes without states are read; readers then choose among the
states as they choose among Silver's rows, so a corrected month needs the
flights of its new files and none of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators import gold_states
from contrail.plans import refresh
from contrail.plans.lake import LAYER_PARTITIONS, Lake, current_silver, read_partitioned, stored_versions, write_partitions

STATES = "flight_states"


def states_schema(spark: SparkSession, landing: T.StructType) -> T.StructType:
    """Schema of the stored states; partition values are text."""
    nothing = spark.createDataFrame([], refresh.silver_schema(landing))
    return gold_states.flight_states(nothing, LAYER_PARTITIONS).schema


def update_states(spark: SparkSession, lake: Lake, landing: T.StructType) -> list[str]:
    """Add the states of Silver writes that have none yet; returns the ids of those writes.

    A run that stopped half-way replaces its own partitions when it is repeated.
    """
    written = stored_versions(spark, lake, "clean").select("batch").distinct()
    held = read_partitioned(spark, lake.gold(STATES), states_schema(spark, landing))
    if held is not None:
        written = written.join(held.select("batch").distinct(), "batch", "left_anti")
    new = sorted(r.batch for r in written.collect())
    if new:
        clean = read_partitioned(spark, lake.clean, refresh.silver_schema(landing)).where(F.col("batch").isin(new))
        write_partitions(gold_states.flight_states(clean, LAYER_PARTITIONS), lake.gold(STATES), LAYER_PARTITIONS)
    return new


def read_states(spark: SparkSession, lake: Lake, landing: T.StructType) -> DataFrame:
    """States of the file versions and rebuilds that readers see."""
    schema = states_schema(spark, landing)
    rows = read_partitioned(spark, lake.gold(STATES), schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    rebuilds = read_partitioned(spark, lake.ops(refresh.SILVER_REBUILDS), refresh.REBUILDS_SCHEMA)
    return current_silver(rows, stored_versions(spark, lake, "bronze"), rebuilds)
