"""Struct building that keeps field names inside higher-order lambdas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields(**cols: Column) -> Column:
    """``named_struct`` from keyword arguments, in argument order."""
    args: list[Column] = []
    for name, col in cols.items():
        args.extend([F.lit(name), col])
    return F.named_struct(*args)
