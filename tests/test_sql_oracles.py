"""Each query that has DuckDB SQL beside it equals that SQL on the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from vigil.plans import alerting, boards, items, logs, telemetry
from vigil.sql import oracle_queries

PLANS = [boards, telemetry, alerting, items, logs]
FOLDERS = ["sf0.001", "sf0.01", "odd"]


def plan(name):
    for m in PLANS:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_equals_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    cols, expected = duck(root, oracle_queries()[name])
    df = plan(name)(spark, root)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    assert canon(got) == canon(expected)
