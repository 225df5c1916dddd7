"""The monthly refresh: Bronze, Silver, reprocessing and Gold, in order.

Stage order matters. Bronze streams new files first, then replaced files are
reloaded (reloading before the stream would load a new file twice). Silver
starts after Bronze has committed. Corrected months are rebuilt after Silver
has scored them, and Gold is refreshed last for the data months the run
touched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.quality import Rule, score_rows
from contrail.plans import gold_tables
from contrail.plans.lake import MONTH, VERSION, Lake, append_rows, current_silver, exists, is_current, \
    read_partitioned, stored_versions
from contrail.sources.layouts import RESCUED, read_layouts
from contrail.streaming import bronze as bronze_stream
from contrail.streaming import silver as silver_stream
from contrail.streaming.event_log import EventLog

SILVER_REBUILDS = "silver_rebuilds"
REBUILDS_SCHEMA = "ingest_year string, ingest_month string, file_version string, batch string"


@dataclass
class RefreshResult:
    update_id: str
    bronze_batches: list[dict] = field(default_factory=list)
    reloaded: list[str] = field(default_factory=list)
    silver_batches: list[tuple[int, int]] = field(default_factory=list)
    rebuilt_months: list[tuple[str, str]] = field(default_factory=list)
    gold_refresh: str | None = None


def _stamp(prefix: str) -> str:
    return prefix + datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


# ------------------------------------------------------------------ reading the layers

def read_bronze(spark: SparkSession, lake: Lake, landing: T.StructType) -> DataFrame | None:
    """The stored Bronze table, every version (None before the first run)."""
    return read_partitioned(spark, lake.bronze, bronze_stream.bronze_schema(landing))


def read_current_bronze(spark: SparkSession, lake: Lake, landing: T.StructType) -> DataFrame | None:
    """Bronze as readers see it: of each ingest month, the newest files whole."""
    rows = read_bronze(spark, lake, landing)
    return rows if rows is None else rows.where(is_current(stored_versions(spark, lake, "bronze")))


def silver_schema(landing: T.StructType) -> T.StructType:
    fields = [T.StructField(f.name.lower(), f.dataType) for f in bronze_stream.bronze_schema(landing).fields
              if f.name not in ("batch", RESCUED)]
    return T.StructType(fields + [T.StructField("rejection_reason", T.StringType()),
                                  T.StructField("batch", T.StringType())])


def read_silver(spark: SparkSession, lake: Lake, landing: T.StructType, table: str) -> DataFrame | None:
    """A Silver table as readers see it: newest versions, newest rebuilds."""
    rows = read_partitioned(spark, lake.layer(table), silver_schema(landing))
    if rows is None:
        return None
    rebuilds = read_partitioned(spark, lake.ops(SILVER_REBUILDS), REBUILDS_SCHEMA)
    return current_silver(rows, stored_versions(spark, lake, "bronze"), rebuilds)


def read_scored(spark: SparkSession, lake: Lake, landing: T.StructType) -> DataFrame:
    """Both Silver tables together, as readers see them."""
    schema = silver_schema(landing)
    tables = [read_silver(spark, lake, landing, t) for t in ("clean", "rejected")]
    clean, rejected = [spark.createDataFrame([], schema) if t is None else t for t in tables]
    return clean.select(schema.names).unionByName(rejected.select(schema.names))


# ------------------------------------------------------------------ stages

def refresh_bronze(spark: SparkSession, landing_root: str, lake: Lake, events: EventLog | None,
                   max_files_per_trigger: int | None = None) -> tuple[T.StructType, list[dict], list[str]]:
    """Stream new files into Bronze, then load those that were replaced in place or held back.

    Files with a header not approved are held back and named in an error once
    all others are loaded; see :func:`contrail.sources.layouts.approve_layout`.
    A tree that does not exist yet has no new files.
    """
    known_schema = bronze_stream.stored_landing_schema(spark, lake.landing_schema)
    if known_schema is not None and not exists(spark, landing_root):
        return known_schema, [], []
    schema = bronze_stream.infer_landing_schema(spark, landing_root, lake.landing_schema)
    batches = bronze_stream.run_bronze_stream(spark, landing_root, lake, events, max_files_per_trigger)
    replaced: list[str] = []
    for paths, counts in bronze_stream.load_waiting_files(spark, landing_root, lake, _stamp("r"), events):
        replaced += paths
        batches.append(counts)
    bronze_stream.stop_on_unknown_layout(spark, landing_root, lake, read_layouts(spark, lake.landing_schema))
    return schema, batches, replaced


def refresh_silver(spark: SparkSession, lake: Lake, landing: T.StructType, rules: list[Rule],
                   events: EventLog | None, max_files_per_trigger: int | None = None) -> list[tuple[int, int]]:
    """Score the Bronze rows not scored before into both Silver tables."""
    return silver_stream.run_silver_stream(spark, lake, bronze_stream.bronze_schema(landing), rules, events,
                                           max_files_per_trigger)


def corrected_months(bronze_versions: DataFrame) -> DataFrame:
    """Ingest months stored with more than one modification time."""
    return (bronze_versions.groupBy(*MONTH).agg(F.count_distinct("file_modified").alias("versions"))
            .where(F.col("versions") > 1).select(*MONTH))


def _month_list(frame: DataFrame, columns: list[str]) -> list[tuple]:
    """Distinct months of a small per-version frame; at most one per calendar month."""
    return [tuple(r) for r in frame.select(*columns).distinct().collect()]


def in_ingest_months(months: list[tuple[str, str]]):
    """Condition on partition values: the row was ingested in one of these months."""
    return F.concat_ws("/", *MONTH).isin(["/".join(m) for m in months])


def rebuild_silver(spark: SparkSession, lake: Lake, landing: T.StructType, rules: list[Rule],
                   months: DataFrame, events: EventLog | None = None) -> str:
    """Rescore the newest version of the given ingest months from Bronze.

    No CSV is read again. Both Silver tables get the rebuilt rows under one
    rebuild batch, and the rebuild is recorded so that readers take those
    versions from it alone, even a table the rebuild left empty.
    """
    batch_id = _stamp("p")
    listed = _month_list(months, MONTH)
    latest = read_current_bronze(spark, lake, landing).where(in_ingest_months(listed))
    silver_stream.write_silver_batch(latest, rules, lake, batch_id, events)
    versions = stored_versions(spark, lake, "bronze")
    rebuilt = (versions.where(is_current(versions) & in_ingest_months(listed)).select(*VERSION).distinct()
               .withColumn("batch", F.lit(batch_id)))
    append_rows(rebuilt, lake.ops(SILVER_REBUILDS))
    return batch_id


def refresh_gold_months(spark: SparkSession, lake: Lake, landing: T.StructType, rules: list[Rule],
                        changed: DataFrame, events: EventLog | None = None) -> str:
    """Refresh Gold for the data months of every version of the changed ingest months.

    The record of stored versions names those months and the ingest months
    that hold them, so no other month's Silver files are read.
    """
    written = stored_versions(spark, lake, "clean")
    flown = written.select(*MONTH, F.explode("data_months").alias("flown")).select(*MONTH, "flown.*").distinct()
    listed = _month_list(flown.where(in_ingest_months(_month_list(changed, MONTH))), ["year", "month"])
    months = spark.createDataFrame(listed, "year int, month int")
    same = [flown["year"].eqNullSafe(months["year"]), flown["month"].eqNullSafe(months["month"])]
    holding = _month_list(flown.join(F.broadcast(months), same, "left_semi"), MONTH)
    clean = read_silver(spark, lake, landing, "clean")
    if clean is None:
        clean = spark.createDataFrame([], silver_schema(landing))
    clean = clean.where(in_ingest_months(holding))
    if events is not None:
        events.planned({f"main.gold.{name}": "INCREMENTAL" for name in gold_tables.gold.MONTHLY_TABLES}
                       | {"main.gold.monthly_trend": "COMPLETE_RECOMPUTE"})
    refresh_id = gold_tables.refresh_gold(spark, clean, months, lake)
    if events is not None:
        events.completed(*[f"main.gold.{name}" for name in gold_tables.gold.GOLD_TABLES])
    return refresh_id


def run_refresh(spark: SparkSession, landing_root: str, lake: Lake, rules: list[Rule],
                update_id: str | None = None, max_files_per_trigger: int | None = None) -> RefreshResult:
    """Refresh the lake from the files of a landing tree: all stages in order."""
    def ingest(events: EventLog, result: RefreshResult) -> T.StructType:
        schema, result.bronze_batches, result.reloaded = refresh_bronze(
            spark, landing_root, lake, events, max_files_per_trigger)
        return schema

    return _refresh(spark, lake, rules, ingest, update_id, max_files_per_trigger)


def refresh_from_rows(spark: SparkSession, landed: DataFrame, lake: Lake, rules: list[Rule],
                      update_id: str | None = None) -> RefreshResult:
    """Refresh the lake from landed lines held in a table instead of files.

    ``landed`` has the landing columns, ``source_file`` and ``file_modified``.
    """
    def ingest(events: EventLog, result: RefreshResult) -> T.StructType:
        schema = bronze_stream.landing_columns(landed.schema)
        if not exists(spark, lake.landing_schema):
            bronze_stream.store_landing_schema(spark, schema, lake.landing_schema)
        result.bronze_batches = [bronze_stream.write_bronze_batch(landed, lake, _stamp("t"), events)]
        return schema

    return _refresh(spark, lake, rules, ingest, update_id)


def _refresh(spark: SparkSession, lake: Lake, rules: list[Rule],
             ingest: Callable[[EventLog, RefreshResult], T.StructType], update_id: str | None = None,
             max_files_per_trigger: int | None = None) -> RefreshResult:
    """Bronze by ``ingest``, then Silver, reprocessing of corrected months and Gold."""
    events = EventLog(spark, lake.ops("pipeline_events"), update_id)
    events.update_started()
    result = RefreshResult(events.update_id)
    try:
        schema = ingest(events, result)
        result.silver_batches = refresh_silver(spark, lake, schema, rules, events, max_files_per_trigger)
        versions = stored_versions(spark, lake, "bronze")
        # Batch ids are partition values: one per micro-batch or reload, a short list.
        done = read_partitioned(spark, lake.ops("pipeline_batches"))
        batches = versions.select("batch").distinct()
        if done is not None:
            batches = batches.join(F.broadcast(done.select("batch").distinct()), "batch", "left_anti")
        new_ids = [r.batch for r in batches.collect()]
        if not new_ids:
            events.update_finished("COMPLETED")
            return result
        touched = versions.where(F.col("batch").isin(new_ids)).select(*MONTH).distinct()
        corrected = corrected_months(versions).join(touched, MONTH, "left_semi")
        result.rebuilt_months = [(r.ingest_year, r.ingest_month) for r in corrected.collect()]
        if result.rebuilt_months:
            rebuild_silver(spark, lake, schema, rules, corrected, events)
        if read_partitioned(spark, lake.gold("airline_monthly_kpi")) is None:
            gold_tables.build_gold(spark, read_silver(spark, lake, schema, "clean"), lake)
        else:
            result.gold_refresh = refresh_gold_months(spark, lake, schema, rules, touched, events)
        append_rows(spark.createDataFrame([(b,) for b in new_ids], "batch string"), lake.ops("pipeline_batches"))
        events.update_finished("COMPLETED")
    except Exception as exc:
        events.error(None, f"{type(exc).__name__}: {exc}")
        events.update_finished("FAILED")
        raise
    return result
