"""Delivery times predicted when an order comes in.

A linear model of the logarithm of the duration, learned from past deliveries. All its
inputs are known one minute after the order: the trip, its travel quote, the lead time,
the hour, and whether a courier has already taken the job.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.geometry import planar_distance

INPUTS = ["claimed", "claim_seconds", "quoted", "quote_seconds", "distance", "lead_minutes", "package_size", "hour_sin", "hour_cos"]


def order_inputs(jobs: DataFrame, claims: DataFrame, quotes: DataFrame, restaurant_places: DataFrame, within_s: int = 60) -> DataFrame:
    """``job_id`` and :data:`INPUTS` of each job, from rows recorded up to ``within_s``
    seconds after its creation. ``claims`` have the courier that made them."""
    created = jobs.select(F.col("job_id").alias("request_id"), "create_time")

    def early(rows: DataFrame, time: str) -> DataFrame:
        age = F.unix_timestamp(time) - F.unix_timestamp("create_time")
        return rows.join(created, "request_id").withColumn("age", age).where(F.col("age") <= within_s)

    claimed = early(claims.where("driver_id is not null"), "claimed_at").where("age >= 0").groupBy("request_id").agg(F.min("age").alias("claim_seconds"))
    usable = quotes.where("lower(trim(outcome)) = 'ok' and duration_s is not null")
    quoted = early(usable, "quoted_at").groupBy("request_id").agg(F.max_by("duration_s", F.struct("quoted_at", "quote_id")).alias("quote_seconds"))
    places = restaurant_places.select("restaurant_id", "x", "y")

    clock = F.hour("create_time") * (2 * math.pi / 24)
    lead = (F.unix_timestamp("pickup_time") - F.unix_timestamp("create_time")) / 60
    rows = jobs.join(places, "restaurant_id", "left").withColumnRenamed("job_id", "request_id").join(claimed, "request_id", "left").join(quoted, "request_id", "left")
    values = {
        "claimed": F.col("claim_seconds").isNotNull(),
        "claim_seconds": F.col("claim_seconds"),
        "quoted": F.col("quote_seconds").isNotNull(),
        "quote_seconds": F.col("quote_seconds"),
        "distance": planar_distance(F.col("x"), F.col("y"), F.col("dropoff_x"), F.col("dropoff_y")),
        "lead_minutes": lead,
        "package_size": F.col("package_size"),
        "hour_sin": F.sin(clock),
        "hour_cos": F.cos(clock),
    }
    return rows.select(F.col("request_id").alias("job_id"), *(F.coalesce(values[name].cast("double"), F.lit(0.0)).alias(name) for name in INPUTS))


def learn_durations(inputs: DataFrame, delivered: DataFrame, path: str) -> tuple[PipelineModel, float] | None:
    """Learn from ``delivered`` (``job_id, seconds``), save the model to ``path`` and
    return it with the factor that makes its predictions right in the median. None if
    nothing has been delivered."""
    rows = inputs.join(delivered.where("seconds > 0"), "job_id").withColumn("log_seconds", F.log("seconds"))
    rows = rows.checkpoint()
    if rows.isEmpty():
        return None
    regression = LinearRegression(featuresCol="inputs", labelCol="log_seconds", predictionCol="log_predicted", regParam=0.01)
    model = Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), regression]).fit(rows)
    off = model.transform(rows).agg(F.percentile_approx(F.col("log_seconds") - F.col("log_predicted"), 0.5, 10_000)).first()[0]
    factor = math.exp(off)
    model.save(f"{path}/regression")
    rows.sparkSession.createDataFrame([(factor,)], "factor double").write.parquet(f"{path}/factor")
    return model, factor


def load_durations(spark, path: str) -> tuple[PipelineModel, float]:
    """A model that :func:`learn_durations` saved."""
    return PipelineModel.load(f"{path}/regression"), spark.read.parquet(f"{path}/factor").first().factor


def predict_durations(model: tuple[PipelineModel, float], inputs: DataFrame) -> DataFrame:
    """``job_id, predicted_s`` of each row of inputs."""
    regression, factor = model
    return regression.transform(inputs).select("job_id", (F.exp("log_predicted") * factor).alias("predicted_s"))
