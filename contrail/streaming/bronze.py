"""Bronze: landed CSV files streamed once into the raw table.

The stream reads each new ``*.csv`` file under the landing tree once, as text
fields. The file's header tells its layout, and with it the column and type of
each field (see ``contrail.sources.layouts``). A file whose header is not
approved is held back whole and loaded once it is. Values that do not fit are
kept with their row and listed in a quarantine table. Directory names are not
turned into partition columns (``recursiveFileLookup``), so a row's own
``Year`` and ``Month`` are never shadowed by its path.

Each micro-batch is written through ``foreachBatch`` into partitions of its
own, so a micro-batch replayed after a failure replaces what it wrote before.
The two expectations are counted with ``observe`` while the batch is written,
in the same pass, and logged as flow progress.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.bronze import HAS_FLIGHT_DATE, VALID_PARTITION, add_lineage
from contrail.operators.acquisition import list_landing
from contrail.plans.lake import LAYER_PARTITIONS, Lake, append_rows, exists, file_version, read_partitioned, \
    record_batch, stored_versions, write_partitions
from contrail.sources.landing import header_changes, read_header_lines
from contrail.sources.layouts import RESCUED, RESCUED_TYPE, Layouts, read_layouts, store_layout
from contrail.streaming.event_log import EventLog

# A field left out is NULL, a quoted empty one is empty text; Spark only tells them apart if NULL has a text of its own.
CSV_OPTIONS = {"header": True, "nullValue": "\u0001"}
FILE_LAYOUTS = "file_layouts"
FILE_LAYOUTS_SCHEMA = "path string, file_modified timestamp, layout int, loaded boolean"
QUARANTINE_SCHEMA = ("source_file string, file_modified timestamp, column_name string, raw_value string, row_count bigint, "
                     "batch string")
# Files loaded outside the stream by one batch, and named in an error message.
FILES_A_BATCH, FILES_NAMED = 1_000, 20
BRONZE_FLOW = "main.bronze.bronze_flights_raw"
LINEAGE_SCHEMA = [
    T.StructField(RESCUED, RESCUED_TYPE),
    T.StructField("source_file", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
    T.StructField("ingest_year", T.StringType()),
    T.StructField("ingest_month", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("file_version", T.StringType()),
    T.StructField("batch", T.StringType()),
]


class HeaderDriftError(RuntimeError):
    """A landed file's header differs from the stored landing schema."""


# ------------------------------------------------------------------ schema

def infer_landing_schema(spark: SparkSession, landing_root: str, store: str,
                         sampling_ratio: float = 1.0) -> T.StructType:
    """The landing CSV schema, inferred once and kept at ``store``.

    ``store`` must lie outside the landing tree. When it already holds a
    schema, that schema is returned and nothing is inferred again.
    """
    stored = stored_landing_schema(spark, store)
    if stored is not None:
        return stored
    schema = (spark.read.option("header", True).option("inferSchema", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
              .option("samplingRatio", sampling_ratio).csv(landing_root).schema)
    store_landing_schema(spark, schema, store)
    return schema


def stored_landing_schema(spark: SparkSession, store: str) -> T.StructType | None:
    """The schema kept at ``store``, or None before the first run."""
    return read_layouts(spark, store).schema if exists(spark, store) else None


def store_landing_schema(spark: SparkSession, schema: T.StructType, store: str) -> None:
    """Keep a known landing schema at ``store``, so that none is inferred; its columns are the first layout."""
    store_layout(spark, store, schema.names, schema)


def schema_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The schema as rows: position (from 1), column name and type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def landing_columns(landed: T.StructType) -> T.StructType:
    """The CSV's own columns of a table of landed lines."""
    return T.StructType([f for f in landed.fields if f.name not in ("source_file", "file_modified")])


def bronze_schema(landing: T.StructType) -> T.StructType:
    """Bronze table schema: the landing columns, lineage and partition columns."""
    return T.StructType(list(landing.fields) + LINEAGE_SCHEMA)


# ------------------------------------------------------------------ header drift

def check_headers(new_files: DataFrame, schema: T.StructType) -> DataFrame:
    """Compare each new file's header with the stored schema's column names.

    Returns ``path, header_matches, changes``; the first lines are read on the
    executors.
    """
    return (read_header_lines(new_files)
            .withColumn("changes", header_changes([f.name for f in schema.fields], F.col("header")))
            .select("path", (F.size("changes") == 0).alias("header_matches"), "changes"))


def stop_on_header_drift(checked: DataFrame) -> None:
    """Raise before streaming when any new file's header changed."""
    drifted = checked.where(~F.col("header_matches")).collect()
    if drifted:
        lines = [f"{r.path}: {', '.join(r.changes)}" for r in drifted]
        raise HeaderDriftError("landing header changed:\n" + "\n".join(lines))


# ------------------------------------------------------------------ layouts of files

def file_layouts(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per landed file version looked at: its layout (NULL while not approved), and whether it was loaded apart."""
    found = read_partitioned(spark, lake.ops(FILE_LAYOUTS), FILE_LAYOUTS_SCHEMA)
    if found is None:
        found = spark.createDataFrame([], FILE_LAYOUTS_SCHEMA)
    return found.groupBy("path", "file_modified").agg(F.max("layout").alias("layout"), F.max("loaded").alias("loaded"))


def landed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    return (list_landing(spark, landing_root).where(F.col("path").endswith(".csv"))
            .select("path", F.col("modification_time").alias("file_modified")))


def place_files(spark: SparkSession, landing_root: str, lake: Lake, layouts: Layouts) -> None:
    """Find the layout of all files that have none yet, by their header lines."""
    version = ["path", "file_modified"]
    known = file_layouts(spark, lake)
    unplaced = landed_files(spark, landing_root).join(known.where("layout is not null"), version, "left_anti")
    if unplaced.isEmpty():
        return
    placed = (unplaced.join(read_header_lines(unplaced), "path")
              .select(*version, layouts.number(F.col("header")).alias("layout"), F.lit(False).alias("loaded")))
    news = placed.join(known.select(*version, F.lit(True).alias("seen")), version, "left")
    append_rows(news.where("layout is not null or seen is null").drop("seen"), lake.ops(FILE_LAYOUTS))


def waiting_files(spark: SparkSession, landing_root: str, lake: Lake) -> DataFrame:
    """Files of known layout whose present version Bronze lacks although the stream has passed.

    These were replaced in place, held back until their layout was approved,
    or landed while the stream started.
    """
    version = ["path", "file_modified"]
    stored = stored_versions(spark, lake, "bronze").select(F.col("source_file").alias("path"), "file_modified")
    in_month = add_lineage(landed_files(spark, landing_root), "path").where("ingest_year is not null and ingest_month is not null")
    placed = file_layouts(spark, lake).where("layout is not null and not loaded")
    return in_month.select(*version).join(placed, version, "left_semi").join(stored, version, "left_anti")


def stop_on_unknown_layout(spark: SparkSession, landing_root: str, lake: Lake, layouts: Layouts) -> None:
    """Raise if any landed file waits for its layout to be approved, naming what changed."""
    version = ["path", "file_modified"]
    held = landed_files(spark, landing_root).join(file_layouts(spark, lake).where("layout is null"), version, "left_semi")
    number = held.count()
    if number:
        changes = header_changes(layouts.headers[-1], F.col("header"))
        named = read_header_lines(held.orderBy("path").limit(FILES_NAMED)).select("path", changes.alias("changes")).collect()
        lines = [f"{r.path}: {', '.join(r.changes)}" for r in sorted(named)]
        raise HeaderDriftError(f"{number} file(s) with a changed header are held back:\n" + "\n".join(lines))


def quarantine_values(spark: SparkSession, lake: Lake, batch_id: str, schema: T.StructType) -> None:
    """List the values of one Bronze write that did not fit, with the number of rows that have each."""
    rows = read_partitioned(spark, lake.bronze, schema).where((F.col("batch") == batch_id) & F.col(RESCUED).isNotNull())
    values = rows.select("source_file", "file_modified", F.explode(RESCUED).alias("value")).select("source_file", "file_modified", "value.*")
    counted = values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("row_count"))
    write_partitions(counted.withColumn("batch", F.lit(batch_id)), lake.quarantine, ["batch"])


# ------------------------------------------------------------------ the stream

def quarantined_values(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every value that did not fit its column: file version, column, text and number of rows."""
    found = read_partitioned(spark, lake.quarantine, QUARANTINE_SCHEMA)
    return spark.createDataFrame([], QUARANTINE_SCHEMA) if found is None else found


def expectation_metrics(batch: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach the two expectation counters to a batch being written."""
    observation = Observation(f"bronze_expectations_{id(batch)}")
    valid = F.col("ingest_year").isNotNull() & F.col("ingest_month").isNotNull()
    observed = batch.observe(
        observation,
        F.count_if(valid).alias("partition_passed"),
        F.count_if(~valid).alias("partition_failed"),
        F.count_if(valid & F.col("FlightDate").isNotNull()).alias("date_passed"),
        F.count_if(valid & F.col("FlightDate").isNull()).alias("date_failed"),
        F.count_if(valid & F.col(RESCUED).isNotNull()).alias("rows_rescued"),
    )
    return observed, observation


def write_bronze_batch(batch: DataFrame, lake: Lake, batch_id: str,
                       events: EventLog | None = None) -> dict:
    """Lineage, expectations and a partition-scoped write of one batch.

    ``batch`` holds landing columns plus ``source_file``, ``file_modified`` and,
    if any values did not fit, ``rescued``. Returns the observed counts.
    """
    if RESCUED not in batch.columns:
        batch = batch.withColumn(RESCUED, F.lit(None).cast(RESCUED_TYPE))
    lined = add_lineage(batch, at=F.current_timestamp())
    observed, observation = expectation_metrics(lined)
    rows = (observed.where(F.col("ingest_year").isNotNull() & F.col("ingest_month").isNotNull())
            .withColumn("file_version", file_version())
            .withColumn("batch", F.lit(batch_id)))
    write_partitions(rows, lake.bronze, LAYER_PARTITIONS)
    record_batch(batch.sparkSession, lake, "bronze", batch_id, rows.schema)
    metrics = observation.get
    if metrics["rows_rescued"]:
        quarantine_values(batch.sparkSession, lake, batch_id, rows.schema)
    if events is not None:
        events.flow_progress(BRONZE_FLOW, "COMPLETED", rows_out=metrics["partition_passed"], expectations=[
            {"name": VALID_PARTITION, "dataset": "bronze_flights_raw",
             "passed_records": metrics["partition_passed"], "failed_records": metrics["partition_failed"]},
            {"name": HAS_FLIGHT_DATE, "dataset": "bronze_flights_raw",
             "passed_records": metrics["date_passed"], "failed_records": metrics["date_failed"]},
        ])
    return metrics


def _with_file(lines: DataFrame) -> DataFrame:
    return lines.select("*", F.col("_metadata.file_path").alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("file_modified"))


def read_landing_stream(spark: SparkSession, landing_root: str, layouts: Layouts,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files under the landing tree as text fields, with their path and modification time."""
    reader = (spark.readStream.schema(layouts.field_schema()).options(**CSV_OPTIONS)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_file(reader.csv(landing_root))


def typed_lines(lines: DataFrame, lake: Lake, layouts: Layouts) -> DataFrame:
    """Landed lines with the table's columns; those of files without an approved layout are left out."""
    placed = (file_layouts(lines.sparkSession, lake).where("layout is not null")
              .select(F.col("path").alias("source_file"), "file_modified", "layout"))
    return layouts.typed(lines.join(placed, ["source_file", "file_modified"]))


def run_bronze_stream(spark: SparkSession, landing_root: str, lake: Lake, events: EventLog | None = None,
                      max_files_per_trigger: int | None = None,
                      after_write: Callable[[str], None] | None = None) -> list[dict]:
    """Ingest every file not read before, then stop (a triggered run).

    ``after_write`` is called with the batch id after each batch is written
    and before the stream commits it; a failure there leaves the batch to be
    replayed on the next run. Returns the observed counts of each batch.
    """
    layouts = read_layouts(spark, lake.landing_schema)
    place_files(spark, landing_root, lake, layouts)
    observed: list[dict] = []

    def each_batch(batch: DataFrame, epoch: int) -> None:
        batch_id = f"s{epoch:06d}"
        observed.append(write_bronze_batch(typed_lines(batch, lake, layouts), lake, batch_id, events))
        if after_write is not None:
            after_write(batch_id)

    query = (read_landing_stream(spark, landing_root, layouts, max_files_per_trigger)
             .writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", lake.checkpoint("bronze"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return observed


def load_waiting_files(spark: SparkSession, landing_root: str, lake: Lake, batch_id: str,
                       events: EventLog | None = None) -> Iterator[tuple[list[str], dict]]:
    """Load the files that the stream will not read again, a group at a time; paths and counts of each group.

    A replaced file becomes a new version under the group's own batch id.
    """
    layouts = read_layouts(spark, lake.landing_schema)
    waiting = waiting_files(spark, landing_root, lake).persist()
    for number, group in enumerate(batched(waiting.toLocalIterator(), FILES_A_BATCH)):
        paths = [r.path for r in group]
        lines = _with_file(spark.read.schema(layouts.field_schema()).options(**CSV_OPTIONS).csv(paths))
        counts = write_bronze_batch(typed_lines(lines, lake, layouts), lake, f"{batch_id}-{number:04d}", events)
        done = spark.createDataFrame([(r.path, r.file_modified, None, True) for r in group], FILE_LAYOUTS_SCHEMA)
        append_rows(done.coalesce(1), lake.ops(FILE_LAYOUTS))
        yield paths, counts
    waiting.unpersist()
