"""Exact arrival-delay distributions.

``percentile_disc`` keeps the number of flights per distinct delay, so partial
aggregation works and a group's state is bounded by the distinct minutes that
the delay rules allow, even for a route that holds a large share of all
flights. The value returned is the smallest one with at least the requested
share of values at or below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Percentiles of the carrier-month distribution, in output order.
CARRIER_PERCENTILES = (25, 50, 75, 90, 99)


def operated_with_delay(clean: DataFrame) -> DataFrame:
    """Operated flights (not cancelled, not diverted) with a known arrival delay."""
    return clean.where((F.col("cancelled") == 0) & (F.col("diverted") == 0)
                       & F.col("arrdelay").isNotNull())


def _percentile(percent: int) -> Column:
    return F.expr(f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY arrdelay)").cast("double")


def arrival_delay_percentiles(clean: DataFrame) -> DataFrame:
    """Quartiles and tail percentiles of arrival delay per carrier and month."""
    return (operated_with_delay(clean)
            .groupBy(F.col("year").cast("int").alias("year"),
                     F.col("month").cast("int").alias("month"),
                     "reporting_airline")
            .agg(F.count(F.lit(1)).alias("operated_flights"),
                 *(_percentile(p).alias(f"p{p}") for p in CARRIER_PERCENTILES)))


def route_delay_percentiles(clean: DataFrame) -> DataFrame:
    """90th-percentile arrival delay per directed route over all history."""
    return (operated_with_delay(clean)
            .groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("operated_flights"),
                 _percentile(90).alias("p90")))


def carrier_percentile_trend(percentiles: DataFrame) -> DataFrame:
    """Change of each carrier's median and 90th-percentile delay since its previous month with flights.

    ``percentiles`` has the rows of :func:`arrival_delay_percentiles`.
    """
    before = Window.partitionBy("reporting_airline").orderBy("year", "month")
    return percentiles.select(
        "year", "month", "reporting_airline", "operated_flights", "p50", "p90",
        F.lag("p50").over(before).alias("prev_p50"), F.lag("p90").over(before).alias("prev_p90"),
        (F.col("p50") - F.lag("p50").over(before)).alias("p50_change"),
        (F.col("p90") - F.lag("p90").over(before)).alias("p90_change"))
