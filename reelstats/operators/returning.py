"""Forecast of which raters come back.

A user's past is described as it looked at the start of each of several
periods. For the earlier periods it is known who came back; a logistic
regression learns from these and forecasts the last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.ratings import SECONDS_PER_DAY
from reelstats.operators.joins import valid_ratings

# Days in which a rater may come back, and length of the periods in which the past is counted.
PERIOD_DAYS = 90
# Past periods to learn from.
LEARNED_PERIODS = 4
# Periods before its start by which a user is described.
SEEN_PERIODS = 8
FEATURES = tuple(f"recent_{i}" for i in range(1, 5)) + ("active_periods", "total", "days_since_last", "days_since_first")


def rater_periods(ratings: DataFrame, day: dt.date) -> DataFrame:
    """One row per user and period start with a rating before it: user_id, period, returned, features.

    ``period`` 0 starts at ``day`` (midnight UTC), period k ends where k - 1
    starts. ``returned`` tells of a rating within the period. The log is
    shuffled once, as one row of counts per user and task.
    """
    start = int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp())
    length = PERIOD_DAYS * SECONDS_PER_DAY
    ts, span = F.col("ts"), LEARNED_PERIODS + SEEN_PERIODS

    def begin(period: int) -> int:
        return start - period * length

    def rated_in(period: int) -> Column:
        return F.when((ts >= begin(period)) & (ts < begin(period - 1)), 1)

    dated = valid_ratings(ratings).where(ts < begin(-1)).select("user_id", "ts")
    users = dated.groupBy("user_id").agg(
        F.min("ts").alias("_first"),
        *[F.count(rated_in(p)).alias(f"_in_{p}") for p in range(span + 1)],
        *[F.count(F.when(ts < begin(p), 1)).alias(f"_before_{p}") for p in range(LEARNED_PERIODS + 1)],
        *[F.max(F.when(ts < begin(p), ts)).alias(f"_last_{p}") for p in range(LEARNED_PERIODS + 1)],
    )

    def days_before(period: int, moment: Column) -> Column:
        return F.log1p((F.lit(begin(period)) - moment) / SECONDS_PER_DAY)

    def described(p: int) -> Column:
        seen = [F.col(f"_in_{p + i}") for i in range(1, SEEN_PERIODS + 1)]
        values = [F.log1p(c) for c in seen[:4]]
        values += [sum(((c > 0).cast("double") for c in seen), F.lit(0.0)), F.log1p(f"_before_{p}"), days_before(p, F.col(f"_last_{p}")), days_before(p, F.col("_first"))]
        return F.struct(F.lit(p).alias("period"), (F.col(f"_in_{p}") > 0).alias("returned"), *[v.alias(n) for n, v in zip(FEATURES, values)])

    known = F.filter(F.array(*[described(p) for p in range(LEARNED_PERIODS + 1)]), lambda s: s.total > 0)
    return users.select("user_id", F.inline(known))


def predict_returning_raters(periods: DataFrame) -> DataFrame:
    """Each rater of period 0 with the forecast that they return: user_id, returned, probability.

    ``periods`` is a stored table of :func:`rater_periods`. Where all known
    raters did the same, the forecast is their share, drawn towards one half.
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(periods.withColumn("label", F.col("returned").cast("double")))
    known, asked = rows.where("period > 0"), rows.where("period = 0")
    count, returned = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < returned < count:
        fitted = LogisticRegression(maxIter=50, regParam=0.001).fit(known.select("features", "label"))
        asked = fitted.transform(asked).withColumn("probability", vector_to_array("probability")[1])
    else:
        asked = asked.withColumn("probability", F.lit((returned + 1) / (count + 2)))
    return asked.select("user_id", "returned", "probability")


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: raters, share that returned, mean squared error of the forecast and of giving everyone that share."""
    hit = F.col("returned").cast("double")
    return forecast.agg(
        F.count("*").alias("raters"), F.avg(hit).alias("returned_share"),
        F.avg((F.col("probability") - hit) ** 2).alias("squared_error"),
        (F.avg(hit) * (1 - F.avg(hit))).alias("squared_error_of_share"),
    )
