"""Per-area CSV files of the demand series, as model-training input.

Export writes one file per area folder (``area_id=<id>``): a header line
``timestamp,numberOfDeliveries`` and one line per hour in hour order. Each
export is a new version folder under the target, so an export replaces
earlier exports of the same areas without deleting them. Import reads such
folders back, taking each area from the newest version that holds it, and
also reads the legacy layout with three header rows (field names, types,
flags) and a space after each comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.sources.versions import new_version

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def export_series(series: DataFrame, path: str) -> DataFrame:
    """Write one CSV per area and return what was written per area.

    Rows are shuffled by area (one area's series is bounded by its hours) and
    sorted within each task, so every area folder receives one ordered file.
    """
    rows = series.select(
        "area_id",
        "start_hour",
        F.date_format("start_hour", TIME_FORMAT).alias("timestamp"),
        F.col("count_of_jobs").alias("numberOfDeliveries"),
    )
    (
        rows.repartition("area_id")
        .sortWithinPartitions("area_id", "start_hour")
        .drop("start_hour")
        .write.mode("errorifexists")
        .option("header", True)
        .partitionBy("area_id")
        .csv(new_version(path))
    )
    return series.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("rows_written"), F.min("start_hour").alias("first_hour"), F.max("start_hour").alias("last_hour")
    )


def import_series(spark: SparkSession, path: str) -> DataFrame:
    """Read per-area CSV folders back into (area_id, start_hour, count_of_jobs).

    Header lines of either layout fail to parse and are skipped, stray spaces
    are trimmed, the area comes from the folder name, each area is read from
    the newest export version holding it, and a repeated line counts once.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .schema("ts string, n string")
        .csv(path)
        .select("ts", "n", F.col("_metadata.file_path").alias("_file"))
    )
    area = F.regexp_extract("_file", r"/(?:area_id=)?([0-9]+)/[^/]*$", 1)
    version = F.regexp_extract("_file", r"/version=([^/]+)/", 1)
    parsed = raw.select(
        version.alias("_version"),
        F.when(area != "", area.cast("bigint")).alias("area_id"),
        F.try_to_timestamp(F.trim("ts"), F.lit(TIME_FORMAT)).alias("start_hour"),
        F.trim("n").try_cast("bigint").alias("count_of_jobs"),
    )
    parsed = parsed.filter(
        F.col("area_id").isNotNull() & F.col("start_hour").isNotNull() & F.col("count_of_jobs").isNotNull()
    )
    newest = parsed.groupBy("area_id").agg(F.max("_version").alias("_version"))
    return parsed.join(newest, ["area_id", "_version"], "left_semi").drop("_version").distinct()
