"""Queries compared with DuckDB SQL over the sample tables."""

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from tonnage.plans import queries as Q
from tonnage.plans.duckdb_sql import BY_QUERY

TABLES = ["countries", "country_sets", "tech_codes", "material_db", "material_factors", "iam_results",
          "capacity_results", "sdf_targets", "sdf_intensities", "sdf_indicators"]


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple("" if isinstance(x, float) or x is None else str(x) for x in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def compare(expected_rows, actual_rows):
    exp = sorted(expected_rows, key=_sort_key)
    act = sorted(actual_rows, key=_sort_key)
    assert len(exp) == len(act)
    bad = [(e, a) for e, a in zip(exp, act) if not all(_same(x, y) for x, y in zip(e, a))]
    assert not bad, bad[:3]


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(BY_QUERY[name]).df()
    got = getattr(Q, name)(spark, folder)
    cols = list(expected.columns)
    assert sorted(cols) == sorted(got.columns)
    exp_rows = [tuple(_plain(x) for x in r) for r in expected[cols].itertuples(index=False, name=None)]
    act_rows = [tuple(_plain(r[c]) for c in cols) for r in got.collect()]
    compare(exp_rows, act_rows)
