"""Versioned table folders: replacing a table never deletes anything.

A write that replaces a table goes to a new ``version=<utc time>-<id>``
folder under the table's path (an error if it somehow exists); readers take
the newest version. Older versions stay until an operator retires them, so a
job never removes a path it did not create in the same run, and a reader
never sees a half-written replacement.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def new_version(base: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest finished version folder under ``base``, or None. A
    write that was stopped leaves no success marker and is passed over."""
    if not exists(spark, base):
        return None
    hpath, fs = _fs(spark, base)
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    for name in sorted((n for n in names if n.startswith("version=")), reverse=True):
        path = f"{base.rstrip('/')}/{name}"
        if exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def write_version(df: DataFrame, base: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the newest version of the table at ``base``."""
    path = new_version(base)
    writer = df.write.mode("errorifexists")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)
    return path


def read_latest(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, base)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
