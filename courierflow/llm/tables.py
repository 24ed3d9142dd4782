"""Reading the text tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courierflow.llm.hashing import slices
from courierflow.session import ensure_checkpoint_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back: its lineage ends there, and lost executors recompute nothing."""
    return _written(df, name)[0]


def _written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


class Rounds:
    """The table of a job that goes over its rows again and again. Each round's rows
    are written before those of the round before are removed, so a lost executor
    recomputes one round at most and only two rounds are stored at a time."""

    def __init__(self, rows: DataFrame, name: str):
        self.name = name
        self.rows, self._path = _written(rows, name)

    def replace(self, rows: DataFrame) -> DataFrame:
        old = self._path
        self.rows, self._path = _written(rows, self.name)
        context = rows.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(old)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        return self.rows


def text_megabytes(docs: DataFrame, column: str = "text") -> int:
    """Size of all texts, which sets how many groups a job deals them to."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0]
    return 1 + (total or 0) // 1_000_000


def annotate(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    columns: str,
    returned: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add columns computed from slices of rows, in one pass without a shuffle.

    ``columns`` declares the new ones as DDL; an existing column of the same
    name is replaced. ``returned`` names the old ones to return (default: all).
    ``text`` is the column whose bytes bound a slice.
    """
    new = StructType.fromDDL(columns)
    old = [f for f in df.schema.fields if f.name not in new.names and (returned is None or f.name in returned)]
    names = [f.name for f in old]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            made = [pa.array(x) if isinstance(x, np.ndarray) else x for x in compute(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + made, names=names + new.names)

    return df.mapInArrow(run, StructType(old + new.fields))
