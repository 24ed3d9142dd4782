"""Tables of a scheduled job, committed run by run.

Every run writes its rows to folders of its own and enters itself in the ledger
last. Rows count only once their run is entered, so a run that was stopped halfway
leaves nothing behind that a reader sees, and the next run starts from the last one
entered. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courierflow.sources.versions import exists

ENTRY = "run string, until timestamp, entered timestamp"


class Ledger:
    """The job whose tables lie under ``base``. ``until`` of a run is the moment up to
    which it took its input; one run at a time."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self.run = f"r{uuid.uuid4().hex}"

    def entries(self) -> DataFrame:
        path = f"{self.base}/ledger"
        return self.spark.read.schema(ENTRY).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], ENTRY)

    def last(self) -> tuple[str, datetime] | None:
        """The newest run entered and its ``until``."""
        newest = self.entries().orderBy(F.desc("until"), F.desc("entered")).first()
        return (newest.run, newest.until) if newest else None

    def write(self, rows: DataFrame, table: str) -> DataFrame:
        """Write this run's rows of a table and read them back."""
        path = f"{self.base}/{table}/run={self.run}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, until: datetime) -> None:
        entry = self.spark.createDataFrame([(self.run, until)], "run string, until timestamp")
        entry.withColumn("entered", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.base}/ledger")
        self.run = f"r{uuid.uuid4().hex}"

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Rows that all entered runs wrote to a table; empty if there are none."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not exists(self.spark, f"{self.base}/{table}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(f"{self.base}/{table}")
        return rows.join(F.broadcast(self.entries().select("run")), "run", "left_semi").select(*schema.names)

    def snapshot(self, table: str, schema: StructType | str) -> DataFrame:
        """What the last run entered wrote to a table; empty if there is none."""
        last = self.last()
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.base}/{table}/run={last[0]}")
