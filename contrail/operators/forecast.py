"""Forecasting at take-off how late a flight will arrive.

Most of an arrival delay is the departure delay, known when a flight leaves. A
linear model learns the rest: the time made up or lost on the way, from taxi
time, schedule, distance, carrier and airports. Medians stand in for missing
values.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# More minutes than this made up or lost count as this when learning, so that a few odd records do not bend the model.
MOST_LOST = 60.0
NUMBERS = ["known_delay", "known_taxi", "known_elapsed", "known_distance", "morning", "evening"]
NAMES = ["reporting_airline", "origin", "dest"]
NAME_FEATURES = 1024


def at_take_off(flights: DataFrame) -> DataFrame:
    """Columns known at take-off; a missing departure delay follows from the clock times."""
    minutes = {c: F.floor(F.col(c) / 100) * 60 + F.col(c) % 100 for c in ("crsdeptime", "deptime")}
    by_clock = F.pmod(minutes["deptime"] - minutes["crsdeptime"] + 720, F.lit(1440)) - 720
    angle = minutes["crsdeptime"] * (3.141592653589793 / 720)
    return flights.withColumns({
        "known_delay": F.coalesce("depdelay", by_clock.cast("double")), "known_taxi": F.col("taxiout").cast("double"),
        "known_elapsed": F.col("crselapsedtime").cast("double"), "known_distance": F.col("distance").cast("double"),
        "morning": F.coalesce(F.sin(angle), F.lit(0.0)), "evening": F.coalesce(F.cos(angle), F.lit(0.0)),
        **{f"known_{c}": F.coalesce(c, F.lit("")) for c in NAMES}})


def learn_arrival_delay(flights: DataFrame) -> PipelineModel:
    """Fit on past flights with their ``arrdelay``; all of them, in one pass over summed products."""
    lost = F.col("arrdelay") - F.coalesce("known_delay", F.lit(0.0))
    known = at_take_off(flights).withColumn("lost", F.greatest(F.least(lost, F.lit(MOST_LOST)), F.lit(-MOST_LOST)))
    filled = [f"{c}_filled" for c in NUMBERS]
    return Pipeline(stages=[
        Imputer(inputCols=NUMBERS, outputCols=filled, strategy="median"),
        FeatureHasher(inputCols=[f"known_{c}" for c in NAMES], outputCol="names", numFeatures=NAME_FEATURES),
        VectorAssembler(inputCols=[*filled, "names"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="lost", predictionCol="lost_on_the_way", solver="normal", regParam=0.3),
    ]).fit(known)


def forecast_arrival_delay(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """``flights`` with ``forecast_arr_delay``, from what is known at take-off alone; never NULL."""
    forecast = F.col("known_delay_filled") + F.col("lost_on_the_way")
    return model.transform(at_take_off(flights)).select(*flights.columns, forecast.alias("forecast_arr_delay"))
