"""Where a lakehouse's tables live and how they are written and read.

A lake is one root folder with ``bronze``, ``silver``, ``gold`` and ``ops``
sub-folders of Parquet tables, plus ``_checkpoints`` and ``_schemas``.

Bronze and Silver are partitioned by ``ingest_year, ingest_month,
file_version, batch``. ``file_version`` identifies one landed file version (its
modification time and a hash of its path); ``batch`` identifies the write:
``s…`` for a streaming micro-batch, ``r…`` for a reload of a replaced file,
``p…`` for a reprocessing rebuild. Every write replaces only its own batch
partitions (dynamic partition overwrite), so replaying a micro-batch after a
failure rewrites the same partitions instead of adding rows twice.

Each write also records what it stored in ``ops/stored_versions``: per layer,
file version and batch, the row count and (for clean rows) the months flown.
That record has one row per stored partition, never per flight, and answers
which files are known, which versions are current and which ingest months hold
a data month, without reading flights.

Nothing is deleted. Readers select the current partitions instead:

* Bronze and Silver keep each ingest month's files of the newest modification
  time, given to the scan as literal partition values, one per ingest month;
* a Silver version rebuilt by reprocessing is read from its newest rebuild
  batch only (recorded in ``ops/silver_rebuilds``);
* a Gold month refreshed incrementally is read from its newest refresh only
  (recorded in ``ops/gold_refreshes``), so a month a refresh leaves empty is
  empty for readers too.

A full reset builds every table anew below ``generations/<id>`` and names that
generation in ``ops/generations`` once it is whole; :func:`open_lake` finds the
newest. Logs, report history and approved layouts belong to no generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = ["ingest_year", "ingest_month"]
VERSION = [*MONTH, "file_version"]
LAYER_PARTITIONS = [*VERSION, "batch"]
GOLD_PARTITIONS = ["year", "month", "refresh"]
SILVER_TABLE = "silver_table"
CLEAN_TABLE, REJECTED_TABLE = "silver_flights_clean", "silver_flights_rejected"
STORED_VERSIONS = "stored_versions"
GENERATIONS = "generations"
# Both Silver tables of two and a half years of months fit.
OPEN_FILES, OPEN_FILES_A_TASK = "spark.sql.maxConcurrentOutputFileWriters", 64
# Histories of the lake as a whole; a full reset goes on with them.
LOGS = {"ingestion_events", "pipeline_events", "run_summary", GENERATIONS}
STORED_VERSIONS_SCHEMA = ("ingest_year string, ingest_month string, file_version string, source_file string, "
                          "file_modified timestamp, row_count bigint, "
                          "data_months array<struct<year:int, month:int>>, layer string, batch string")


def file_version(path_col: str = "source_file", time_col: str = "file_modified"):
    """Identifier of one landed file version: modification time and path hash."""
    return F.concat(F.date_format(F.col(time_col), "yyyyMMdd'T'HHmmss.SSSSSS"), F.lit("-"),
                    F.lower(F.hex(F.xxhash64(F.col(path_col)))))


@dataclass(frozen=True)
class Lake:
    root: str
    generation: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def built(self, *parts: str) -> str:
        """Path of something that a full reset builds anew."""
        return self.path(*parts) if self.generation is None else self.path("generations", self.generation, *parts)

    @property
    def bronze(self) -> str:
        return self.built("bronze", "bronze_flights_raw")

    @property
    def quarantine(self) -> str:
        """Values that did not fit their column, by file."""
        return self.built("bronze", "quarantined_values")

    @property
    def silver(self) -> str:
        """Folder of both Silver tables, each a partition of its own."""
        return self.built("silver")

    @property
    def clean(self) -> str:
        return self.built("silver", f"{SILVER_TABLE}={CLEAN_TABLE}")

    @property
    def rejected(self) -> str:
        return self.built("silver", f"{SILVER_TABLE}={REJECTED_TABLE}")

    def layer(self, name: str) -> str:
        """Path of ``bronze``, ``clean`` or ``rejected``."""
        return {"bronze": self.bronze, "clean": self.clean, "rejected": self.rejected}[name]

    def gold(self, name: str) -> str:
        return self.built("gold", name)

    def ops(self, name: str) -> str:
        return self.path("ops", name) if name in LOGS else self.built("ops", name)

    def checkpoint(self, name: str) -> str:
        return self.built("_checkpoints", name)

    @property
    def landing_schema(self) -> str:
        return self.path("_schemas", "landing_schema.json")


# ------------------------------------------------------------------ writing

def write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    A task keeps the files of several partitions open at once, so that its rows
    need not be sorted first; only rows of further partitions are.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES, None)
    conf.set(OPEN_FILES, str(OPEN_FILES_A_TASK))
    try:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))
    finally:
        if before is None:
            conf.unset(OPEN_FILES)
        else:
            conf.set(OPEN_FILES, before)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


# ------------------------------------------------------------------ reading

def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_partitioned(spark: SparkSession, path: str,
                     schema: T.StructType | str | None = None) -> DataFrame | None:
    """A partitioned table with string partition values, or None if absent."""
    if not exists(spark, path):
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        # A table whose writes produced no rows has no data files to read.
        return None


def open_lake(spark: SparkSession, root: str) -> Lake:
    """The lake at ``root``, in the generation that its last full reset built."""
    resets = read_partitioned(spark, Lake(root).ops(GENERATIONS), "generation string")
    return Lake(root, None if resets is None else resets.agg(F.max("generation")).first()[0])


# ------------------------------------------------------------------ stored versions

def record_batch(spark: SparkSession, lake: Lake, layer: str, batch_id: str, schema: T.StructType) -> int:
    """Record the file versions that one write stored in a layer; returns their row count.

    Reads back only the partitions of that write. Recording it again after a
    replayed write replaces its entries.
    """
    stored = read_partitioned(spark, lake.layer(layer), schema)
    if stored is None:
        return 0
    flown = F.struct(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
    months = F.collect_set(flown) if layer == "clean" else F.lit(None)
    # A version is one file at one time. As keys these add no groups, and unlike greatest texts they need no sorted rows.
    entries = (stored.where(F.col("batch") == batch_id).groupBy(*VERSION, "source_file", "file_modified")
               .agg(F.count(F.lit(1)).alias("row_count"),
                    months.cast("array<struct<year:int, month:int>>").alias("data_months"))
               .withColumns({"layer": F.lit(layer), "batch": F.lit(batch_id)}))
    write_partitions(entries, lake.ops(STORED_VERSIONS), ["layer", "batch"])
    written = stored_versions(spark, lake, layer).where(F.col("batch") == batch_id)
    return written.agg(F.sum("row_count").alias("n")).first().n or 0


def stored_versions(spark: SparkSession, lake: Lake, layer: str | None = None) -> DataFrame:
    """What was written: a row per layer, file version and batch (none before the first write)."""
    entries = read_partitioned(spark, lake.ops(STORED_VERSIONS), STORED_VERSIONS_SCHEMA)
    if entries is None:
        entries = spark.createDataFrame([], STORED_VERSIONS_SCHEMA)
    return entries if layer is None else entries.where(F.col("layer") == layer)


def _delivery():
    """Ingest month and modification time of a stored row, from partition values alone."""
    return F.concat_ws("/", *MONTH, F.substring_index("file_version", "-", 1))


def is_current(bronze_versions: DataFrame):
    """Condition on partition values: the row belongs to its ingest month's newest files.

    All files of a month that share the newest modification time count. The
    condition lists one literal per ingest month, so a scan skips the
    partitions of older versions.
    """
    newest = bronze_versions.groupBy(*MONTH).agg(F.max(_delivery()).alias("delivery")).collect()
    return _delivery().isin([r.delivery for r in newest])


def current_silver(silver: DataFrame, bronze_versions: DataFrame, rebuilds: DataFrame | None) -> DataFrame:
    """Silver rows of each month's newest version, from its newest rebuild if any."""
    rows = silver.where(is_current(bronze_versions))
    if rebuilds is None:
        return rows
    newest_rebuild = rebuilds.groupBy(*VERSION).agg(F.max("batch").alias("rebuild_batch"))
    rows = rows.join(F.broadcast(newest_rebuild), VERSION, "left")
    keep = F.col("rebuild_batch").isNull() | (F.col("batch") == F.col("rebuild_batch"))
    return rows.where(keep).select(*silver.columns)


def version_board(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per layer and file version: stored rows, the writes that hold them, and whether readers see it.

    An older version stays hidden in every layer, even where the newest one
    has no rows. Only the record of writes is read, no flights.
    """
    entries = stored_versions(spark, lake)
    visible = is_current(entries.where(F.col("layer") == "bronze"))
    return (entries.withColumn("visible", visible).groupBy("layer", *MONTH, "file_modified")
            .agg(F.sum("row_count").alias("row_count"), F.max("visible").alias("visible"),
                 F.array_sort(F.collect_set("batch")).alias("batches")))


def current_gold(table: DataFrame, refreshes: DataFrame | None) -> DataFrame:
    """Gold rows of each data month from the newest refresh that covered it."""
    newest = table.select("year", "month", "refresh").distinct()
    if refreshes is not None:
        newest = newest.unionByName(refreshes.select("year", "month", "refresh"))
    newest = newest.groupBy("year", "month").agg(F.max("refresh").alias("refresh"))
    cond = [table[k].eqNullSafe(newest[k]) for k in GOLD_PARTITIONS]
    return table.join(F.broadcast(newest), cond, "left_semi")
