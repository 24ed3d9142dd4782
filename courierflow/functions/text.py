"""Text normalisation shared by account matching and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_email(c: Column) -> Column:
    """Account key: lower-cased, trailing white space removed. Nothing else is
    changed, and no character acts as a wildcard when keys are compared."""
    return F.regexp_replace(F.lower(c), r"\s+$", "")


def digits_only(c: Column) -> Column:
    """Keep only the digits of a phone number; empty becomes NULL."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)
