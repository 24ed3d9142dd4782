"""Typed scans of the source tables.

Each table is read with its declared schema. The file's own schema (from the
parquet footer, no data read) must match it column for column, so a drifted
file fails loudly instead of being cast silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.schemas import FEEDBACK_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    declared = (TABLES | FEEDBACK_TABLES)[name]
    path = table_path(root, name)
    if check:
        found = spark.read.parquet(path).schema
        if _shape(found) != _shape(declared):
            raise SchemaMismatch(f"{name}: file has {_shape(found)}, declared {_shape(declared)}")
    return spark.read.schema(declared).parquet(path)


def typed_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read all eleven tables with their declared schemas; one row per table
    with its row count and the distinct non-NULL values of its first column."""
    parts = []
    for name, schema in TABLES.items():
        df = read_table(spark, root, name)
        first = schema.fields[0].name
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.countDistinct(first).alias("distinct_first"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_first")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
