"""Gold: the eight aggregate tables over clean Silver rows.

Each table is defined by one Spark SQL file in ``gold_sql/``. A definition
reads its input as ``{clean}`` (clean Silver rows, lower-case columns) or, for
the trend table, ``{airline_monthly_kpi}``; the DataFrames are bound at run
time, so no global view is registered. Catalyst plans each one: partial
aggregation before the shuffle, pushed-down filters and pruned columns.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame

SQL_DIR = Path(__file__).with_name("gold_sql")

# The Gold tables in build order; monthly_trend reads airline_monthly_kpi.
GOLD_TABLES = (
    "airline_monthly_kpi",
    "route_monthly_kpi",
    "route_summary",
    "airport_daily_ops",
    "delay_cause_analysis",
    "time_block_performance",
    "cancellation_analysis",
    "monthly_trend",
)

# Tables keyed by the data month; each can be rebuilt one month at a time.
MONTHLY_TABLES = GOLD_TABLES[:-1]


def read_definition(name: str, sql_dir: str | Path = SQL_DIR) -> str:
    return (Path(sql_dir) / f"{name}.sql").read_text()


def read_definitions(sql_dir: str | Path = SQL_DIR) -> dict[str, str]:
    """SQL text of every Gold table, in build order."""
    return {name: read_definition(name, sql_dir) for name in GOLD_TABLES}


def changed_definitions(old: dict[str, str], new: dict[str, str]) -> dict[str, str]:
    """Of ``new``, the definitions that differ from ``old`` and those that read one of them, directly or not."""
    changed: dict[str, str] = {}
    for name, text in new.items():
        if text != old.get(name) or any("{" + earlier + "}" in text for earlier in changed):
            changed[name] = text
    return changed


def run_definition(text: str, **frames: DataFrame) -> DataFrame:
    """Run SQL text whose ``{name}`` placeholders are the given DataFrames."""
    spark = next(iter(frames.values())).sparkSession
    return spark.sql(text, **frames)


def _gold(name: str, **frames: DataFrame) -> DataFrame:
    return run_definition(read_definition(name), **frames)


def airline_monthly_kpi(clean: DataFrame) -> DataFrame:
    """Carrier x month scorecard (31 columns)."""
    return _gold("airline_monthly_kpi", clean=clean)


def route_monthly_kpi(clean: DataFrame) -> DataFrame:
    """Directed route x carrier x month with raw labels (20 columns)."""
    return _gold("route_monthly_kpi", clean=clean)


def route_summary(clean: DataFrame) -> DataFrame:
    """Directed route x month across carriers (22 columns)."""
    return _gold("route_summary", clean=clean)


def airport_daily_ops(clean: DataFrame) -> DataFrame:
    """Airport x direction x day (18 columns)."""
    return _gold("airport_daily_ops", clean=clean)


def delay_cause_analysis(clean: DataFrame) -> DataFrame:
    """Carrier x month late arrivals by cause (22 columns)."""
    return _gold("delay_cause_analysis", clean=clean)


def time_block_performance(clean: DataFrame) -> DataFrame:
    """Carrier x departure block x month (13 columns)."""
    return _gold("time_block_performance", clean=clean)


def cancellation_analysis(clean: DataFrame) -> DataFrame:
    """Carrier x cancellation code x month (10 columns)."""
    return _gold("cancellation_analysis", clean=clean)


def monthly_trend(kpi: DataFrame) -> DataFrame:
    """The scorecard with changes and ranks (42 columns)."""
    return _gold("monthly_trend", airline_monthly_kpi=kpi)


BUILDERS = {
    "airline_monthly_kpi": airline_monthly_kpi,
    "route_monthly_kpi": route_monthly_kpi,
    "route_summary": route_summary,
    "airport_daily_ops": airport_daily_ops,
    "delay_cause_analysis": delay_cause_analysis,
    "time_block_performance": time_block_performance,
    "cancellation_analysis": cancellation_analysis,
}


def _duckdb_clean_rows() -> str:
    from contrail.operators.versions import LATEST_BRONZE_DUCKDB_SQL

    # The fifteen rule conditions, as stated in the rule table; a row is clean
    # when none of them is TRUE.
    conditions = [
        "ingest_year IS NULL OR month IS NULL OR dayofmonth IS NULL",
        "reporting_airline IS NULL",
        "origin IS NULL OR dest IS NULL",
        "distance IS NULL",
        "month IS NOT NULL AND (month < 1 OR month > 12)",
        "dayofmonth IS NOT NULL AND (dayofmonth < 1 OR dayofmonth > 31)",
        "distance IS NOT NULL AND distance <= 0",
        "depdelay IS NOT NULL AND (depdelay < -60 OR depdelay > 1440)",
        "arrdelay IS NOT NULL AND (arrdelay < -60 OR arrdelay > 1440)",
        "(deptime IS NOT NULL AND (deptime < 0 OR deptime > 2400)) OR "
        "(arrtime IS NOT NULL AND (arrtime < 0 OR arrtime > 2400))",
        "cancelled = 1 AND arrtime IS NOT NULL",
        "cancelled = 1 AND arrdelay IS NOT NULL",
        "cancelled = 0 AND diverted = 0 AND deptime IS NULL",
        "airtime IS NOT NULL AND actualelapsedtime IS NOT NULL AND airtime > actualelapsedtime",
        "origin IS NOT NULL AND origin = dest",
    ]
    any_rule = " OR ".join(f"({c})" for c in conditions)
    return LATEST_BRONZE_DUCKDB_SQL + f""",
clean AS (SELECT * FROM latest WHERE NOT coalesce({any_rule}, FALSE))"""


# Clean rows in DuckDB SQL; it ends with an open WITH list.
CLEAN_ROWS_DUCKDB_SQL = _duckdb_clean_rows()

# cancellation_analysis in DuckDB SQL, an independent statement for the tests.
CANCELLATION_ANALYSIS_SQL = CLEAN_ROWS_DUCKDB_SQL + """,
by_code AS (
  SELECT CAST(year AS INT) AS year, CAST(month AS INT) AS month, reporting_airline AS reporting_airline,
         cancellationcode AS cancellation_code, count(*) AS flights,
         count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights
  FROM clean GROUP BY 1, 2, 3, 4
),
totals AS (
  SELECT *, sum(flights) OVER w AS total, sum(cancelled_flights) OVER w AS total_cancelled
  FROM by_code WINDOW w AS (PARTITION BY year, month, reporting_airline)
)
SELECT year, month, reporting_airline,
       CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
            WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' ELSE 'Unknown' END AS cancellation_reason,
       cancellation_code, cancelled_flights,
       ((20000 * cancelled_flights + total) // (2 * total)) / 100.0 AS cancellation_rate_pct,
       ((20000 * cancelled_flights + total_cancelled) // (2 * total_cancelled)) / 100.0 AS reason_share_pct,
       CAST(total AS BIGINT) AS airline_total_flights, CAST(total_cancelled AS BIGINT) AS airline_total_cancelled
FROM totals WHERE cancelled_flights > 0
"""
