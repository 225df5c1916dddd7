"""How delay spreads: along an aircraft's day, and to passengers who change flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import pct
from contrail.operators.gold import CLEAN_ROWS_DUCKDB_SQL

LEG = ["tail_number", "flightdate", "crsdeptime", "reporting_airline", "flight_number_reporting_airline", "origin", "dest",
       "lateaircraftdelay"]
ROOT = {"root_crsdeptime": "crsdeptime", "root_flight_number": "flight_number_reporting_airline", "root_origin": "origin",
        "root_dest": "dest"}
# Minutes between a planned arrival and departure for a connection, and those a passenger needs.
SHORTEST, LONGEST, NEEDED = 30, 180, 30
# Minutes of planned departures kept together; a window of connections touches two of these at most.
BUCKET = LONGEST - SHORTEST + 1


def operated(clean: DataFrame) -> DataFrame:
    return clean.where("cancelled = 0 and diverted = 0")


def delay_chains(clean: DataFrame) -> DataFrame:
    """Every leg with late-aircraft delay, traced to the flight of that aircraft's day where it began.

    The root is the latest earlier leg without such delay; ``links`` counts the
    legs from there. ``connected`` tells whether each of them left from where
    the one before had arrived. Without a root, the delay came from before that
    day's records. A leg without tail number, date or time has no day.
    """
    legs = operated(clean).select(*LEG).distinct()
    # Legs outside any day would all meet in one task; each is a partition of its own instead.
    alone = F.when(F.col("tail_number").isNull() | F.col("flightdate").isNull() | F.col("crsdeptime").isNull(), F.struct(*LEG))
    day = (Window.partitionBy("tail_number", "flightdate", "alone")
           .orderBy(*[F.asc_nulls_first(c) for c in LEG if c not in ("tail_number", "flightdate")]))
    earlier, so_far = day.rowsBetween(Window.unboundedPreceding, -1), day.rowsBetween(Window.unboundedPreceding, 0)
    late = F.coalesce(F.col("lateaircraftdelay") > 0, F.lit(False))
    placed = legs.withColumn("alone", alone).withColumns({
        "place": F.row_number().over(day), "jump": ~F.coalesce(F.col("origin") == F.lag("dest").over(day), F.lit(False))})
    traced = placed.withColumns({
        "root": F.last(F.when(~late, F.struct("place", *ROOT.values())), ignorenulls=True).over(earlier),
        "last_jump": F.max(F.when(F.col("jump"), F.col("place"))).over(so_far)})
    connected = F.when(F.col("root").isNotNull(), F.coalesce(F.col("last_jump") <= F.col("root.place"), F.lit(True)))
    return traced.where(late).select(*LEG, *[F.col(f"root.{c}").alias(name) for name, c in ROOT.items()],
                                     (F.col("place") - F.col("root.place")).alias("links"), connected.alias("connected"))


def _minutes(date: str, clock: str) -> Column:
    """Minutes since 1970 of a date and an hhmm time; 2400 is the next midnight."""
    return F.unix_date(date).cast("double") * 1440 + F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def missed_connections(clean: DataFrame) -> DataFrame:
    """Per airport and month of the first flight, the connections of one carrier and those broken by delay.

    A connection leaves 30 to 180 planned minutes; it is missed with less than
    30 actual ones. Flights are counted per minute first. An arrival then meets
    one or two packed lists of departures, so pairs are counted, never listed.
    """
    known = operated(clean).dropna(subset=["flightdate", "crsdeptime", "crselapsedtime", "depdelay", "arrdelay"])
    timed = known.withColumn("leaves", _minutes("flightdate", "crsdeptime")).withColumn("lands", F.col("leaves") + F.col("crselapsedtime"))
    departures = (timed.groupBy("reporting_airline", F.col("origin").alias("airport"), F.col("leaves").alias("planned"),
                                (F.col("leaves") + F.col("depdelay")).alias("actual")).agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("reporting_airline", "airport", F.floor(F.col("planned") / BUCKET).alias("bucket"))
                  .agg(F.collect_list(F.struct("planned", "actual", "n")).alias("departures")))
    first, last = (F.floor((F.col("planned") + wait) / BUCKET) for wait in (SHORTEST, LONGEST))
    arrivals = (timed.groupBy("year", "month", "reporting_airline", F.col("dest").alias("airport"), F.col("lands").alias("planned"),
                              (F.col("lands") + F.col("arrdelay")).alias("actual")).agg(F.count(F.lit(1)).alias("n"))
                .withColumn("bucket", F.explode(F.sequence(first, last))))
    fits = lambda d: (d["planned"] >= F.col("planned") + SHORTEST) & (d["planned"] <= F.col("planned") + LONGEST)
    broken = lambda d: fits(d) & (d["actual"] < F.col("actual") + NEEDED)
    total = lambda kept: F.aggregate(F.filter("departures", kept), F.lit(0).cast("long"), lambda sum_, d: sum_ + d["n"])
    counted = (arrivals.join(departures, ["reporting_airline", "airport", "bucket"])
               .select("year", "month", "airport", (F.col("n") * total(fits)).alias("connections"), (F.col("n") * total(broken)).alias("missed")))
    return (counted.groupBy("year", "month", "airport").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
            .where("connections > 0").withColumn("missed_pct", pct("missed", "connections")))


# The same results in DuckDB SQL over the landed_flights table, stated without regard to speed.
DELAY_CHAINS_SQL = CLEAN_ROWS_DUCKDB_SQL + """,
legs AS (SELECT DISTINCT Tail_Number AS tail_number, FlightDate AS flightdate, CRSDepTime AS crsdeptime,
                Reporting_Airline AS reporting_airline, Flight_Number_Reporting_Airline AS flight_number_reporting_airline,
                Origin AS origin, Dest AS dest, LateAircraftDelay AS lateaircraftdelay
         FROM clean WHERE Cancelled = 0 AND Diverted = 0),
placed AS (SELECT *, row_number() OVER day AS place, lag(dest) OVER day AS came_from FROM legs
           WHERE tail_number IS NOT NULL AND flightdate IS NOT NULL AND crsdeptime IS NOT NULL
           WINDOW day AS (PARTITION BY tail_number, flightdate ORDER BY crsdeptime, reporting_airline NULLS FIRST,
                          flight_number_reporting_airline NULLS FIRST, origin NULLS FIRST, dest NULLS FIRST,
                          lateaircraftdelay NULLS FIRST)),
roots AS (SELECT p.*, (SELECT max(r.place) FROM placed r WHERE r.tail_number = p.tail_number AND r.flightdate = p.flightdate
                       AND r.place < p.place AND NOT coalesce(r.lateaircraftdelay > 0, FALSE)) AS root
          FROM placed p WHERE lateaircraftdelay > 0)
SELECT p.tail_number, p.flightdate, p.crsdeptime, p.reporting_airline, p.flight_number_reporting_airline, p.origin, p.dest,
       p.lateaircraftdelay, r.crsdeptime AS root_crsdeptime, r.flight_number_reporting_airline AS root_flight_number,
       r.origin AS root_origin, r.dest AS root_dest, CAST(p.place - p.root AS INT) AS links,
       CASE WHEN p.root IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM placed b WHERE b.tail_number = p.tail_number AND b.flightdate = p.flightdate AND b.place > p.root
         AND b.place <= p.place AND NOT coalesce(b.origin = b.came_from, FALSE)) END AS connected
FROM roots p LEFT JOIN placed r ON r.tail_number = p.tail_number AND r.flightdate = p.flightdate AND r.place = p.root
UNION ALL
SELECT *, NULL, NULL, NULL, NULL, NULL, NULL FROM legs
WHERE lateaircraftdelay > 0 AND (tail_number IS NULL OR flightdate IS NULL OR crsdeptime IS NULL)
"""

MISSED_CONNECTIONS_SQL = CLEAN_ROWS_DUCKDB_SQL + """,
timed AS (SELECT Year AS year, Month AS month, Reporting_Airline AS carrier, Origin AS origin, Dest AS dest, DepDelay AS dep_delay,
                 ArrDelay AS arr_delay, CRSElapsedTime AS elapsed,
                 date_diff('day', DATE '1970-01-01', FlightDate) * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves
          FROM clean WHERE Cancelled = 0 AND Diverted = 0 AND CRSElapsedTime IS NOT NULL AND DepDelay IS NOT NULL
          AND ArrDelay IS NOT NULL),
pairs AS (SELECT a.year, a.month, a.dest AS airport,
                 d.leaves + d.dep_delay < a.leaves + a.elapsed + a.arr_delay + 30 AS is_missed
          FROM timed a JOIN timed d ON a.carrier = d.carrier AND a.dest = d.origin
          AND d.leaves BETWEEN a.leaves + a.elapsed + 30 AND a.leaves + a.elapsed + 180)
SELECT year, month, airport, count(*) AS connections, count(*) FILTER (WHERE is_missed) AS missed,
       ((20000 * count(*) FILTER (WHERE is_missed) + count(*)) // (2 * count(*))) / 100.0 AS missed_pct
FROM pairs GROUP BY ALL
"""
