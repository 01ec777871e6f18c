"""Run a Spark job and a DuckDB reference query over the same tables and compare rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from tests.oracle_cases import RAW_TABLES

STAMPS = ("loaded_at", "run_id")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def compare(spark_df, root: str, sql: str):
    """Return (missing_in_spark, extra_in_spark, columns) as Counters of rows."""
    cols, rows = duck(root, sql)
    cols_s = [c for c in spark_df.columns if c not in STAMPS]
    assert sorted(cols) == sorted(cols_s), f"columns differ: spark {cols_s} vs reference {cols}"
    idx = [cols.index(c) for c in cols_s]
    ref = Counter(tuple(_norm(r[i]) for i in idx) for r in rows)
    got = Counter(spark_rows(spark_df, cols_s))
    return ref - got, got - ref, cols_s
