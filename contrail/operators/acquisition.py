"""Acquisition: which months have landed, which to fetch, and how fetches went.

Everything here is a DataFrame over the landing listing or the fetch logs; the
month arithmetic is Spark's own (``add_months``, ``sequence``), so the plans
are computed where the listing lives rather than in a driver-side loop.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import month_start

# Smallest archive or CSV accepted as a published monthly file, in bytes.
MIN_FILE_BYTES = 500_000
# First month of history fetched when nothing has landed yet.
BASELINE_MONTH = "2025-01"
# Months the publisher needs before a month's file can exist.
PUBLISH_LAG_MONTHS = 2

# A landed monthly file: .../year=Y/month=M/<name> directly in that directory.
LANDING_FILE_PATTERN = r"(?:^|/)year=([^/]+)/month=([^/]+)/([^/]+)$"
_YM = re.compile(r"^(\d{4})-(\d{2})$")


def parse_month(text: str) -> date:
    """First day of a ``YYYY-MM`` month; raises ValueError otherwise."""
    m = _YM.match(text or "")
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"not a YYYY-MM month: {text!r}")
    return date(int(m.group(1)), int(m.group(2)), 1)


def shift_month(d: date, months: int) -> date:
    index = d.year * 12 + d.month - 1 + months
    return date(index // 12, index % 12 + 1, 1)


# ------------------------------------------------------------------ landed months

def landed_months(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Months whose ``year=Y/month=M`` directory holds ``flights_Y_M.csv``.

    The file name must end with that text exactly (case matters). A zero-length
    file still counts. Pairs that do not form a valid month are ignored.
    """
    path = F.col(path_col)
    y = F.regexp_extract(path, LANDING_FILE_PATTERN, 1)
    m = F.regexp_extract(path, LANDING_FILE_PATTERN, 2)
    name = F.regexp_extract(path, LANDING_FILE_PATTERN, 3)
    expected = F.concat(F.lit("flights_"), y, F.lit("_"), m, F.lit(".csv"))
    return (listing
            .select(y.alias("y"), m.alias("m"), name.alias("name"), expected.alias("expected"))
            .where((F.col("name") != "") & F.col("name").endswith(F.col("expected")))
            .select(month_start("y", "m").alias("month"))
            .where(F.col("month").isNotNull())
            .distinct())


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Listing of a landing tree: ``path, length, modification_time``.

    Uses the ``binaryFile`` source without its content column, so no file is
    read. An unreadable root gives an empty listing.
    """
    schema = "path string, length bigint, modification_time timestamp"
    try:
        df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .load(root).select("path", "length", F.col("modificationTime").alias("modification_time")))
        df.schema
        return df
    except Exception:
        return spark.createDataFrame([], schema)


# ------------------------------------------------------------------ month plans

def month_spine(bounds: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """Every month from ``start`` to ``end`` inclusive, one row per bounds row.

    Both columns are first-of-month dates. A start after the end gives no rows
    (``sequence`` would count down, so it is guarded).
    """
    start, end = F.col(start_col), F.col(end_col)
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    return bounds.select(F.explode(months).alias("month"))


def month_of_text(text: Column) -> Column:
    """First day of a ``YYYY-MM`` text column; fails the query on an invalid month."""
    parsed = F.when(text.rlike(r"^\d{4}-\d{2}$"),
                    month_start(F.substring(text, 1, 4), F.substring(text, 6, 2)))
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a valid YYYY-MM month: "), F.coalesce(text, F.lit("NULL")))))


def ingest_month_spine(bronze: DataFrame) -> DataFrame:
    """Calendar months from the least to the greatest ingest month of Bronze."""
    label = F.concat(F.col("ingest_year"), F.lit("-"), F.col("ingest_month"))
    bounds = bronze.agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
    return month_spine(bounds.select(month_of_text(F.col("lo")).alias("start"),
                                     month_of_text(F.col("hi")).alias("end")))


def acquisition_plan(landed: DataFrame, as_of: date, baseline: str = BASELINE_MONTH,
                     lag: int = PUBLISH_LAG_MONTHS) -> DataFrame:
    """Months to fetch in an incremental run.

    From the month after the latest landed month (or the baseline when nothing
    landed) to the month of ``as_of`` minus ``lag``; when that end is before
    the start, just the start month. Earlier holes are not retried.
    """
    base = parse_month(baseline)
    horizon = shift_month(date(as_of.year, as_of.month, 1), -lag)
    bounds = landed.agg(F.max("month").alias("latest")).select(
        F.coalesce(F.add_months("latest", 1), F.lit(base)).alias("start"),
        F.lit(horizon).alias("horizon"))
    bounds = bounds.select("start", F.greatest("start", "horizon").alias("end"))
    return month_spine(bounds)


def reprocess_plan(landed: DataFrame, start: str, end: str | None = None,
                   as_of: date | None = None) -> DataFrame:
    """Every month of a requested range, landed or not, with a ``landed`` flag.

    ``end`` defaults to the month of ``as_of`` (today when not given). A start
    after the end is an error.
    """
    first = parse_month(start)
    today = as_of or date.today()
    last = parse_month(end) if end else date(today.year, today.month, 1)
    if first > last:
        raise ValueError(f"reprocess start {start} is after end {last:%Y-%m}")
    spark = landed.sparkSession
    bounds = spark.range(1).select(F.lit(first).alias("start"), F.lit(last).alias("end"))
    flags = landed.select("month", F.lit(True).alias("landed")).distinct()
    return (month_spine(bounds).join(flags, "month", "left")
            .select("month", F.coalesce("landed", F.lit(False)).alias("landed")))


# ------------------------------------------------------------------ fetch outcomes

def _mb(bytes_col: Column, places: int) -> Column:
    """Size in MB (bytes / 1048576) as text, rounded half-up to ``places``."""
    mb = F.round(bytes_col.cast("decimal(20,0)") / F.lit(1048576).cast("decimal(8,0)"), places)
    return mb.cast(f"decimal(20,{places})").cast("string")


def classify_fetches(attempts: DataFrame, floor: int = MIN_FILE_BYTES) -> DataFrame:
    """Status and detail of each download attempt, first match wins.

    A NULL size counts as below the floor.
    """
    code = F.col("http_code")
    kind = F.col("error_kind")
    small_archive = F.coalesce(F.col("archive_bytes") < floor, F.lit(True))
    small_csv = F.coalesce(F.col("csv_bytes") < floor, F.lit(True))
    http_error = code.isNotNull() & (code != 200)
    gone = (code == 404) | code.between(500, 599)
    status = (F.when(http_error, F.when(gone, "not_published").otherwise("failed"))
              .when(kind == "network", "not_published")
              .when(kind == "other", "failed")
              .when(small_archive, "not_published")
              .when(kind == "bad_zip", "not_published")
              .when(kind == "no_csv", "failed")
              .when(small_csv, "not_published")
              .otherwise("landed"))
    detail = (F.when(http_error, F.concat(F.lit("HTTP "), code.cast("string")))
              .when(kind == "network", "Network error")
              .when(kind == "other", "Other error")
              .when(small_archive, "File too small (not published yet)")
              .when(kind == "bad_zip", "Corrupt ZIP")
              .when(kind == "no_csv", "No CSV in ZIP")
              .when(small_csv, F.concat(F.lit("CSV too small ("), _mb(F.col("csv_bytes"), 2), F.lit(" MB)")))
              .otherwise(F.concat(_mb(F.col("csv_bytes"), 1), F.lit(" MB"))))
    return attempts.withColumns({"status": status, "detail": detail})


def ingestion_log_rows(classified: DataFrame) -> DataFrame:
    """Ingestion-log rows for classified attempts (year and month as text)."""
    return classified.select(
        "attempt_id", "run_id",
        F.date_format("month", "yyyy").alias("year"),
        F.date_format("month", "MM").alias("month"),
        "status", "detail", "event_time")


def acquisition_counts(classified: DataFrame) -> DataFrame:
    """Per run: attempts and the tally of each status; failed runs flagged.

    ``skipped`` is always 0: the plan never skips a month.
    """
    status = F.col("status")
    return (classified.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(status == "landed").alias("landed"),
        F.lit(0).cast("bigint").alias("skipped"),
        F.count_if(status == "not_published").alias("not_published"),
        F.count_if(status == "failed").alias("failed"))
        .withColumn("run_failed", F.col("failed") > 0))


def ingestion_month_history(events: DataFrame) -> DataFrame:
    """Per month sought: attempts, runs, latest status and first landing."""
    return events.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("run_id").alias("runs"),
        F.max_by("status", "event_time").alias("last_status"),
        F.min(F.when(F.col("status") == "landed", F.col("event_time"))).alias("first_landed_at"))


# Independent statements of three jobs in DuckDB SQL, over views named like the
# input tables; the tests compare the Spark jobs with them.
CLASSIFY_FETCHES_SQL = """
WITH a AS (
  SELECT attempt_id, http_code, error_kind,
         coalesce(archive_bytes < 500000, TRUE) AS small_archive,
         coalesce(csv_bytes < 500000, TRUE) AS small_csv,
         (csv_bytes * 20 + 1048576) // 2097152 AS tenths,
         (csv_bytes * 200 + 1048576) // 2097152 AS hundredths
  FROM fetch_attempts
)
SELECT attempt_id,
  CASE WHEN http_code IS NOT NULL AND http_code <> 200 THEN
         CASE WHEN http_code = 404 OR http_code BETWEEN 500 AND 599 THEN 'not_published' ELSE 'failed' END
       WHEN error_kind = 'network' THEN 'not_published'
       WHEN error_kind = 'other' THEN 'failed'
       WHEN small_archive THEN 'not_published'
       WHEN error_kind = 'bad_zip' THEN 'not_published'
       WHEN error_kind = 'no_csv' THEN 'failed'
       WHEN small_csv THEN 'not_published'
       ELSE 'landed' END AS status,
  CASE WHEN http_code IS NOT NULL AND http_code <> 200 THEN 'HTTP ' || http_code
       WHEN error_kind = 'network' THEN 'Network error'
       WHEN error_kind = 'other' THEN 'Other error'
       WHEN small_archive THEN 'File too small (not published yet)'
       WHEN error_kind = 'bad_zip' THEN 'Corrupt ZIP'
       WHEN error_kind = 'no_csv' THEN 'No CSV in ZIP'
       WHEN small_csv THEN 'CSV too small (' || (hundredths // 100) || '.'
                           || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') || ' MB)'
       ELSE (tenths // 10) || '.' || (tenths % 10) || ' MB' END AS detail
FROM a
"""

ACQUISITION_COUNTS_SQL = """
SELECT run_id, count(*) AS attempted,
       count(*) FILTER (WHERE status = 'landed') AS landed,
       CAST(0 AS BIGINT) AS skipped,
       count(*) FILTER (WHERE status = 'not_published') AS not_published,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'failed') > 0 AS run_failed
FROM (""" + CLASSIFY_FETCHES_SQL + """) c JOIN fetch_attempts USING (attempt_id)
GROUP BY run_id
"""

INGESTION_MONTH_HISTORY_SQL = """
SELECT year, month, count(*) AS attempts, count(DISTINCT run_id) AS runs,
       arg_max(status, event_time) AS last_status,
       min(event_time) FILTER (WHERE status = 'landed') AS first_landed_at
FROM ingestion_events
GROUP BY year, month
"""
