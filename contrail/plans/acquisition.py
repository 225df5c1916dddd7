"""The monthly acquisition run: plan, land archives, classify, log.

Downloading is outside Spark (one HTTP call per month). Everything after it is
a Spark job: archives are unzipped on the executors, one archive per Arrow
batch, and each accepted CSV member is streamed into the landing tree under a
temporary name and then renamed into place, so a rejected download never
replaces a good file. Every attempt is logged before the run fails on a
failed attempt.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import uuid
import zipfile
import zlib
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import month_start
from contrail.operators.acquisition import (MIN_FILE_BYTES, acquisition_counts, acquisition_plan,
                                            classify_fetches, ingestion_log_rows, landed_months,
                                            list_landing)

OUTCOME_COLUMNS = ["path", "month", "member", "csv_bytes", "status", "landed_path"]
OUTCOME_SCHEMA = "path string, month date, member string, csv_bytes bigint, status string, landed_path string"
# Monthly archive names: ontime_<year>_<month>.zip
ARCHIVE_NAME = re.compile(r"ontime_(\d{4})_(\d{1,2})\.zip$", re.IGNORECASE)
ARCHIVE_NAME_SQL = r"(?i)ontime_(\d{4})_(\d{1,2})\.zip$"
LOG_COLUMNS = ["run_id", "year", "month", "status", "detail", "event_time"]


class AcquisitionFailed(RuntimeError):
    """At least one attempt failed; raised after the ingestion log is written."""

    def __init__(self, failed: int, appended: DataFrame):
        super().__init__(f"{failed} acquisition attempt(s) failed")
        self.failed = failed
        self.appended = appended


def _filesystem(root: str):
    from pyarrow import fs as pafs

    uri = root
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    elif "://" not in uri:
        uri = "file://" + uri
    return pafs.FileSystem.from_uri(uri)


def archive_month(path: str) -> date | None:
    name = ARCHIVE_NAME.search(path)
    if not name or not 1 <= int(name.group(2)) <= 12:
        return None
    return dt.date(int(name.group(1)), int(name.group(2)), 1)


def land_archive(path: str, length: int, content: bytes, landing_root: str, min_bytes: int) -> dict:
    """Classify one archive and, when accepted, land its first CSV member.

    First match wins: archive below the floor or not a readable ZIP is
    not_published; no CSV member is failed; a CSV below the floor is
    not_published; a name without a month is failed; otherwise landed, unless
    the member turns out damaged, which is not_published. Sizes are checked
    before anything is written.
    """
    month = archive_month(path)
    row = dict.fromkeys(OUTCOME_COLUMNS)
    row.update(path=path, month=month)
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = archive.infolist()
    except (zipfile.BadZipFile, ValueError, OSError):
        archive, members = None, None
    first_csv = None
    if members is not None:
        first_csv = next((m for m in members if m.filename.lower().endswith(".csv")), None)
        if first_csv is not None:
            row.update(member=first_csv.filename, csv_bytes=first_csv.file_size)
    if length < min_bytes or members is None:
        row["status"] = "not_published"
    elif first_csv is None:
        row["status"] = "failed"
    elif first_csv.file_size < min_bytes:
        row["status"] = "not_published"
    elif month is None:
        row["status"] = "failed"
    else:
        row["status"] = "landed"
        filesystem, base = _filesystem(landing_root)
        folder = f"{base.rstrip('/')}/year={month.year:04d}/month={month.month:02d}"
        target = f"{folder}/flights_{month.year:04d}_{month.month:02d}.csv"
        filesystem.create_dir(folder, recursive=True)
        staging = f"{target}.{uuid.uuid4().hex}.incoming"
        try:
            with archive.open(first_csv) as src, filesystem.open_output_stream(staging) as dst:
                while chunk := src.read(1 << 20):
                    dst.write(chunk)
        except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
            # The member is damaged: drop what was staged here and keep any earlier good file.
            filesystem.delete_file(staging)
            row["status"] = "not_published"
            return row
        filesystem.move(staging, target)
        row["landed_path"] = target
    return row


def extract_archives(spark: SparkSession, archives: DataFrame, landing_root: str, outcomes_path: str,
                     min_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    """Land the first CSV member of each archive; one outcome row per archive.

    Runs once, eagerly, since it writes files: the outcomes are written to
    ``outcomes_path`` in the same pass and read back from there.
    """
    def body(batches):
        import pandas as pd

        for batch in batches:
            rows = [land_archive(p, int(n), bytes(c), landing_root, min_bytes)
                    for p, n, c in zip(batch["path"], batch["length"], batch["content"])]
            yield pd.DataFrame(rows, columns=OUTCOME_COLUMNS)

    # An archive can be large: hand the Python worker one archive at a time.
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        (archives.select("path", "length", "content").mapInPandas(body, OUTCOME_SCHEMA)
         .write.parquet(outcomes_path))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    return spark.read.parquet(outcomes_path)


def fetch_months(spark: SparkSession, months: DataFrame, archives: DataFrame, landing_root: str,
                 outcomes_path: str, min_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    """Land the archive of each sought month; one row per month with its status.

    Of several archives of a month the one with the greatest path counts. A
    month without an archive is not published yet. Columns: ``month, status,
    csv_bytes``.
    """
    year, number = (F.regexp_extract("path", ARCHIVE_NAME_SQL, i) for i in (1, 2))
    dated = archives.select("path", month_start(year, F.lpad(number, 2, "0")).alias("month"))
    chosen = (dated.join(months.select("month").distinct(), "month", "left_semi")
              .groupBy("month").agg(F.max("path").alias("path")))
    outcomes = extract_archives(spark, archives.join(chosen, "path", "left_semi"), landing_root, outcomes_path,
                                min_bytes)
    return (months.select("month").distinct().join(outcomes.select("month", "status", "csv_bytes"), "month", "left")
            .withColumn("status", F.coalesce("status", F.lit("not_published"))))


def log_fetched_months(fetched: DataFrame, run_id: str, log_path: str) -> None:
    """Append one ingestion log row per month of a run."""
    size = F.concat(F.round(F.col("csv_bytes") / 1048576, 1).cast("string"), F.lit(" MB"))
    (fetched.select(F.lit(run_id).alias("run_id"), F.date_format("month", "yyyy").alias("year"),
                    F.date_format("month", "MM").alias("month"), "status",
                    F.when(F.col("status") == "landed", size).otherwise("no usable archive").alias("detail"),
                    F.current_timestamp().alias("event_time"))
     .write.mode("append").parquet(log_path))


def log_ingestion_events(classified: DataFrame, log_path: str) -> int:
    """Append one log row per attempt, creating the table if needed.

    No attempts, no write. Returns the number of rows appended; the log never
    decides what the run does next.
    """
    rows = ingestion_log_rows(classified).select(*LOG_COLUMNS)
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(log_path)
    return n


@dataclass
class AcquisitionResult:
    plan: DataFrame
    outcomes: DataFrame | None
    counts: DataFrame
    appended: DataFrame
    failed: int


def monthly_acquisition(spark: SparkSession, landing_root: str, listing: DataFrame, attempts: DataFrame,
                        archives: DataFrame | None, log_path: str, outcomes_path: str, as_of: date,
                        archive_min_bytes: int = MIN_FILE_BYTES,
                        raise_on_failure: bool = True) -> AcquisitionResult:
    """Plan, land the downloaded archives, classify and log every attempt.

    ``listing`` is the landing tree listing the plan starts from; ``attempts``
    the download outcomes of this run; archives below ``archive_min_bytes``
    are not landed. Raises :class:`AcquisitionFailed`
    after logging when any attempt failed.
    """
    plan = acquisition_plan(landed_months(listing), as_of)
    outcomes = extract_archives(spark, archives, landing_root, outcomes_path, archive_min_bytes) \
        if archives is not None else None
    classified = classify_fetches(attempts)
    appended = ingestion_log_rows(classified)
    log_ingestion_events(classified, log_path)
    counts = acquisition_counts(classified)
    failed = counts.agg(F.sum("failed").alias("n")).first().n or 0
    result = AcquisitionResult(plan, outcomes, counts, appended, failed)
    if failed and raise_on_failure:
        raise AcquisitionFailed(failed, appended)
    return result


__all__ = ["AcquisitionFailed", "AcquisitionResult", "extract_archives", "land_archive",
           "log_ingestion_events", "monthly_acquisition", "list_landing"]
