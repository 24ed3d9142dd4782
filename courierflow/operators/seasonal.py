"""Weekly seasonal smoothing of hourly demand, with a small state per area.

The forecast for an hour is the mean of the same hour in earlier weeks, where each
week back weighs less. The sums behind that mean are all a model has to keep: one
row for each of an area's 168 latest hours. New hours, and corrections of old ones,
are added to them, so a model that is resumed equals one learned in a single pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK = 168
#: Weight of a week relative to the week after it.
KEEP = 0.75
MODEL = "area_id long, start_hour timestamp, total double, weight double"


def _hour_number(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / 3600)


def changes(series: DataFrame, learned: DataFrame) -> DataFrame:
    """Input of :func:`learn`: the hours of ``series`` that ``learned`` lacks, and
    what has been added to the others since."""
    before = learned.select("area_id", "start_hour", F.col("count_of_jobs").alias("before"))
    both = series.join(before, ["area_id", "start_hour"], "left").where("before is null or before != count_of_jobs")
    added = F.col("count_of_jobs") - F.coalesce("before", F.lit(0))
    return both.select("area_id", "start_hour", added.cast("double").alias("total"), F.when(F.col("before").isNull(), 1.0).otherwise(0.0).alias("weight"))


def first_changes(series: DataFrame) -> DataFrame:
    """Input of :func:`learn` when nothing has been learned yet."""
    return series.select("area_id", "start_hour", F.col("count_of_jobs").cast("double").alias("total"), F.lit(1.0).alias("weight"))


def learn(model: DataFrame | None, changed: DataFrame, until: datetime) -> DataFrame:
    """The model after all hours before ``until``, a full hour. Rows of a model and
    changes have the same form: a weighted sum that belongs to an hour."""
    rows = changed if model is None else model.unionByName(changed)
    weeks = F.floor((_hour_number(F.lit(until)) - 1 - _hour_number(F.col("start_hour"))) / WEEK)
    aged = F.pow(F.lit(KEEP), weeks)
    latest = F.timestamp_add("HOUR", weeks * WEEK, F.col("start_hour"))
    return rows.groupBy("area_id", latest.alias("start_hour")).agg(F.sum(F.col("total") * aged).alias("total"), F.sum(F.col("weight") * aged).alias("weight"))


def forecast(model: DataFrame, start: datetime, hours: int) -> DataFrame:
    """``area_id, start_hour, expected`` for each area of the model and each of the
    ``hours`` from ``start`` on. An hour of the week that an area hasn't had yet gets
    the area's mean."""
    means = model.groupBy("area_id").agg((F.sum("total") / F.sum("weight")).alias("mean"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("ahead")
    asked = means.select("area_id", "mean", ahead).withColumn("start_hour", F.timestamp_add("HOUR", F.col("ahead"), F.lit(start)))
    same_hour = F.pmod(_hour_number(F.col("start_hour")), F.lit(WEEK)).alias("slot")
    known = model.select("area_id", same_hour, (F.col("total") / F.col("weight")).alias("seasonal"))
    joined = asked.select("area_id", "mean", "start_hour", same_hour).join(known, ["area_id", "slot"], "left")
    value = F.greatest(F.coalesce("seasonal", "mean"), F.lit(0.0))
    return joined.select("area_id", "start_hour", value.alias("expected"))
