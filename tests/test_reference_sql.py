"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables (small scale and the table copy with nulls,
repeated rows and repeated keys)."""

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from courierflow.plans import demand, dispatch, operations
from courierflow.plans.reference_sql import ORACLES


def _plan(name):
    for module in (dispatch, demand, operations):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, folder):
    got = spark_rows(_plan(name)(spark, folder))
    want = duckdb_rows(folder, ORACLES[name])
    assert not [c for c in got.columns if c not in want.columns]
    problem = diff(got, want, list(got.columns))
    assert problem is None, problem
