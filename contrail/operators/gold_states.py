"""Partial sums of flights that add up to Gold tables.

A state row holds the counts and sums of all flights that share a month, route
(with its labels), carrier and arrival delay in minutes. States of different
files simply add up, and as the delay is part of the key, exact percentiles
come from them too. So a table over all files needs the flights of new files
only; everything else is read from states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ["origin", "origincityname", "originstatename", "dest", "destcityname", "deststatename"]
KEYS = ["year", "month", *ROUTE, "reporting_airline"]
OPERATED = "cancelled = 0 AND diverted = 0"
HAULS = {"short_haul": "distance < 500", "medium_haul": "distance >= 500 AND distance < 1500", "long_haul": "distance >= 1500"}
# Averaged over flights that were not cancelled.
AVERAGED = ["depdelay", "arrdelay", "taxiout", "taxiin", "airtime", "distance"]
MEASURES = {
    "total_flights": "COUNT(*)",
    "operated_flights": f"COUNT_IF({OPERATED})",
    "cancelled_flights": "COUNT_IF(cancelled = 1)",
    "diverted_flights": "COUNT_IF(diverted = 1)",
    **{f"operated_{name}": f"COUNT_IF({OPERATED} AND {haul})" for name, haul in HAULS.items()},
    **{f"{c}_sum": f"SUM(CASE WHEN cancelled = 0 THEN {c} END)" for c in AVERAGED},
    **{f"{c}_rows": f"COUNT(CASE WHEN cancelled = 0 THEN {c} END)" for c in AVERAGED},
    "any_distance_sum": "SUM(distance)",
    "any_distance_rows": "COUNT(distance)",
}
# Operated flights by minutes of arrival delay.
DELAY_BANDS = {
    "on_time_flights": "delay <= 15",
    "flights_early_or_ontime": "delay <= 0",
    "flights_delayed_1_to_15": "delay > 0 AND delay <= 15",
    "flights_delayed_16_to_60": "delay > 15 AND delay <= 60",
    "flights_delayed_61_to_120": "delay > 60 AND delay <= 120",
    "flights_delayed_over_120": "delay > 120",
}


def flight_states(clean: DataFrame, partitions: list[str]) -> DataFrame:
    """States of clean rows, kept apart by ``partitions``.

    ``delay`` is the arrival delay of operated flights and NULL for all others.
    """
    delay = F.expr(f"CASE WHEN {OPERATED} THEN arrdelay END").alias("delay")
    return clean.groupBy(*partitions, *KEYS, delay).agg(*[F.expr(sql).alias(name) for name, sql in MEASURES.items()])


def _add_up(states: DataFrame, keys: list[str]) -> DataFrame:
    """States added up by ``keys``, with delay bands, percentiles and the number of carriers."""
    by_minute = states.groupBy(*keys, "delay").agg(
        *[F.sum(name).alias(name) for name in MEASURES], F.collect_set("reporting_airline").alias("carriers"))
    known = F.sum(F.when(F.col("delay").isNotNull(), F.col("operated_flights")).otherwise(0))
    group = Window.partitionBy(*keys)
    ranked = by_minute.withColumns({"up_to": known.over(group.orderBy("delay")), "known": known.over(group)})
    return ranked.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in MEASURES],
        *[F.expr(f"COALESCE(SUM(operated_flights) FILTER (WHERE {band}), 0)").alias(name) for name, band in DELAY_BANDS.items()],
        *[F.expr(f"COALESCE(SUM(operated_{name}) FILTER (WHERE delay <= 15), 0)").alias(f"on_time_{name}") for name in HAULS],
        *[F.expr(f"MIN(delay) FILTER (WHERE 100 * up_to >= {p} * known)").alias(f"p{p}") for p in (50, 90)],
        F.size(F.array_distinct(F.flatten(F.collect_list("carriers")))).cast("long").alias("num_carriers"))


def _share(part: str, whole: str) -> Column:
    return F.expr(f"CAST(ROUND(TRY_DIVIDE(100.0 * {part}, {whole}), 2) AS DOUBLE)")


def _average(name: str) -> Column:
    return F.expr(f"ROUND(TRY_DIVIDE({name}_sum, {name}_rows), 2)")


def _month() -> list[Column]:
    return [F.col(c).cast("int").alias(c) for c in ("year", "month")]


def _route() -> list[Column]:
    """Columns that name a route, as the route tables show them."""
    ends = [column for end in ("origin", "dest") for column in (
        F.col(end), F.coalesce(f"{end}cityname", end).alias(f"{end}_city"),
        F.coalesce(f"{end}statename", F.lit("")).alias(f"{end}_state"))]
    return [*ends, F.concat("origin", F.lit("-"), "dest").alias("route")]


def _route_measures() -> list[Column]:
    return [_average("depdelay").alias("avg_dep_delay_min"), _average("arrdelay").alias("avg_arr_delay_min"),
            F.round("p90", 2).alias("p90_arr_delay_min"), _average("airtime").alias("avg_airtime_min"),
            _average("distance").alias("avg_distance_miles")]


def _distance_group() -> Column:
    miles = F.expr("TRY_DIVIDE(any_distance_sum, any_distance_rows)")
    return (F.when(miles < 500, "Short-haul (<500 mi)").when(miles < 1500, "Medium-haul (500-1500 mi)")
            .otherwise("Long-haul (>1500 mi)").alias("distance_group"))


def airline_monthly_kpi(states: DataFrame) -> DataFrame:
    """The carrier x month scorecard, from states."""
    return _add_up(states, ["year", "month", "reporting_airline"]).select(
        *_month(), "reporting_airline", "total_flights", "operated_flights", "cancelled_flights", "diverted_flights",
        "on_time_flights", _share("on_time_flights", "operated_flights").alias("on_time_pct"),
        _share("cancelled_flights", "total_flights").alias("cancellation_rate"),
        _share("operated_flights", "total_flights").alias("completion_factor"),
        _average("depdelay").alias("avg_dep_delay_min"), _average("arrdelay").alias("avg_arr_delay_min"),
        F.round("p50", 2).alias("p50_arr_delay_min"), F.round("p90", 2).alias("p90_arr_delay_min"),
        *[name for name in DELAY_BANDS if name != "on_time_flights"],
        _average("taxiout").alias("avg_taxi_out_min"), _average("taxiin").alias("avg_taxi_in_min"),
        _average("airtime").alias("avg_airtime_min"), _average("distance").alias("avg_distance_miles"),
        F.round(F.coalesce("distance_sum", F.lit(0)), 0).cast("double").alias("total_miles_flown"),
        *[f"operated_{name}" for name in HAULS],
        *[_share(f"on_time_{name}", f"operated_{name}").alias(f"otp_{name}") for name in HAULS])


def route_monthly_kpi(states: DataFrame) -> DataFrame:
    """Directed route x carrier x month, from states."""
    return _add_up(states, KEYS).select(
        *_month(), *_route(), "reporting_airline", _distance_group(), "total_flights", "operated_flights",
        _share("on_time_flights", "operated_flights").alias("on_time_pct"),
        _share("cancelled_flights", "total_flights").alias("cancellation_rate"), *_route_measures())


def route_summary(states: DataFrame) -> DataFrame:
    """Directed route x month across carriers, from states."""
    pair = ["year", "month", "origin", "dest"]
    largest = (states.groupBy(*pair, "reporting_airline").agg(F.sum("total_flights").alias("flights"))
               .groupBy(*pair).agg(F.max("flights").alias("largest")).select(*[F.col(c).alias(f"of_{c}") for c in pair], "largest"))
    routes = _add_up(states, ["year", "month", *ROUTE])
    joined = routes.join(largest, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in pair])
    return joined.select(
        *_month(), *_route(), _distance_group(), "total_flights", "operated_flights", "cancelled_flights",
        _share("on_time_flights", "operated_flights").alias("on_time_pct"),
        _share("cancelled_flights", "total_flights").alias("cancellation_rate"), *_route_measures(),
        "num_carriers", _share("largest", "total_flights").alias("top_carrier_market_share"))


BUILDERS = {"airline_monthly_kpi": airline_monthly_kpi, "route_monthly_kpi": route_monthly_kpi, "route_summary": route_summary}
