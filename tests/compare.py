"""Run a reference SQL statement in DuckDB over a folder of tables and
compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = (
    "delivery_areas", "job_statuses", "restaurants", "couriers", "delivery_requests", "courier_claims",
    "job_events", "courier_pings", "route_quotes", "area_forecasts", "model_runs", "courier_feedback",
    "restaurant_feedback",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame.from_records([r.asDict() for r in sdf.collect()], columns=sdf.columns)


def diff(spark_df: pd.DataFrame, duck_df: pd.DataFrame, columns: list[str], tol: float = 1e-6) -> str | None:
    a = rows(spark_df, columns)
    b = rows(duck_df, columns)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=tol, abs_tol=tol):
                    return f"first differing row: spark {ra} vs reference {rb}"
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=tol, abs_tol=tol):
                    return f"first differing row: spark {ra} vs reference {rb}"
            elif x != y:
                return f"first differing row: spark {ra} vs reference {rb}"
    return None
