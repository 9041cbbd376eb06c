"""Jobs against the SQL that states their result, on DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from content_lake import jobs
from content_lake.oracle import ORACLE_SQL


def _duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, data_root, name, size):
    data_dir = os.path.join(data_root, size)
    con = _duck(data_dir)
    expected = [tuple(_norm(x) for x in r) for r in con.execute(ORACLE_SQL[name]).fetchall()]
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, data_dir).collect()]
    if "ORDER BY" in ORACLE_SQL[name].upper():
        assert got == expected
    else:
        assert sorted(got, key=repr) == sorted(expected, key=repr)
