"""The Spark queries against their SQL statements, run by DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from auditflow.plans import access, activity, batch, history
from auditflow.streaming import queries as streaming
from auditflow.plans.sql_statements import QUERY_SQL

DIRS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _duck(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("audit_raw", "allowlist_log", "ecs_topic"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(path, table + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


@pytest.mark.parametrize("sf", DIRS)
@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_its_sql(spark, data_root, sf, name):
    path = os.path.join(data_root, sf)
    columns, expected = _duck(path, QUERY_SQL[name])
    got_df = next(getattr(m, name) for m in (batch, activity, access, history, streaming) if hasattr(m, name))
    got_df = got_df(spark, path)
    assert got_df.columns == columns
    got = [tuple(_norm(x) for x in row) for row in got_df.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
