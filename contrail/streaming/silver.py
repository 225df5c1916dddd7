"""Silver: new Bronze rows scored once and split into clean and rejected.

The stream reads the Bronze table's new files each trigger, scores every row
against the rules in one projection, and writes both Silver tables in that
same pass: each table is a partition of the Silver folder. It is stateless: no
deduplication, no state store, nothing cached.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.quality import Rule, score_rows
from contrail.plans.lake import CLEAN_TABLE, LAYER_PARTITIONS, REJECTED_TABLE, SILVER_TABLE, Lake, \
    record_batch, write_partitions
from contrail.sources.layouts import RESCUED
from contrail.streaming.event_log import EventLog

CLEAN_FLOW = f"main.silver.{CLEAN_TABLE}"
REJECTED_FLOW = f"main.silver.{REJECTED_TABLE}"


def write_silver_batch(bronze_rows: DataFrame, rules: list[Rule], lake: Lake, batch_id: str,
                       events: EventLog | None = None) -> tuple[int, int]:
    """Score a batch of Bronze rows and write both Silver tables in one pass.

    Rows keep their Bronze ``file_version``; ``batch`` becomes ``batch_id``.
    Returns the clean and rejected row counts.
    """
    spark = bronze_rows.sparkSession
    scored = score_rows(bronze_rows.drop("batch", RESCUED), rules).withColumn("batch", F.lit(batch_id))
    table = F.when(F.col("rejection_reason").isNull(), CLEAN_TABLE).otherwise(REJECTED_TABLE)
    write_partitions(scored.withColumn(SILVER_TABLE, table), lake.silver, [SILVER_TABLE, *LAYER_PARTITIONS])
    clean = record_batch(spark, lake, "clean", batch_id, scored.schema)
    rejected = record_batch(spark, lake, "rejected", batch_id, scored.schema)
    if events is not None:
        events.flow_progress(CLEAN_FLOW, "COMPLETED", rows_out=clean)
        events.flow_progress(REJECTED_FLOW, "COMPLETED", rows_out=rejected)
    return clean, rejected


def run_silver_stream(spark: SparkSession, lake: Lake, bronze_schema: T.StructType, rules: list[Rule],
                      events: EventLog | None = None, max_files_per_trigger: int | None = None,
                      after_write: Callable[[str], None] | None = None) -> list[tuple[int, int]]:
    """Score the Bronze rows not scored before, then stop (a triggered run).

    Start it only after the Bronze run has committed. ``after_write`` is
    called after each batch is written and before the stream commits it.
    """
    written: list[tuple[int, int]] = []

    def each_batch(batch: DataFrame, epoch: int) -> None:
        batch_id = f"s{epoch:06d}"
        written.append(write_silver_batch(batch, rules, lake, batch_id, events))
        if after_write is not None:
            after_write(batch_id)

    reader = spark.readStream.schema(bronze_schema).option("basePath", lake.bronze)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(lake.bronze).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", lake.checkpoint("silver"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return written
