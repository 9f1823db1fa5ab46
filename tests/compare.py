"""Comparison of a Spark result with the DuckDB reference SQL of the same name."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

from erpmart.operators.reference_sql import reference_sql
from erpmart.sources.schemas import RAW_SCHEMAS


def data_dir(scale: str) -> str:
    """Folder of one sample scale, from ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def reference_rows(con, name, columns):
    rel = con.execute(reference_sql(name))
    got_cols = [d[0] for d in rel.description]
    assert got_cols == columns, f"{name}: reference columns {got_cols} != {columns}"
    return rel.fetchall()


def diff(spark_df, con, name, drop=()):
    """Return a description of differences (empty string when equal)."""
    cols = spark_df.columns
    expected = reference_rows(con, name, cols)
    got = spark_rows(spark_df)
    keep = [i for i, c in enumerate(cols) if c not in drop]
    a = normalized([tuple(r[i] for i in keep) for r in got])
    b = normalized([tuple(r[i] for i in keep) for r in expected])
    if a == b:
        return ""
    only_a = [r for r in a if r not in b][:3]
    only_b = [r for r in b if r not in a][:3]
    return f"{name}: spark {len(a)} rows, reference {len(b)} rows; spark-only {only_a}; reference-only {only_b}"
