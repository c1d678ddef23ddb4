"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "tracks",
    "track_vectors",
    "track_updates",
    "requests",
    "query_vectors",
    "messages",
    "ui_events",
    "card_views",
)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        return round(float(v), digits) + 0.0
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, columns, digits: int):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray, dict)) and pd.isna(x)) else x, digits) for x in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(spark_df, con, sql: str, digits: int = 9):
    """Return (n_spark, n_sql, mismatching rows sample)."""
    got = spark_df.toPandas()
    exp = con.execute(sql).to_arrow_table().to_pandas()
    columns = list(got.columns)
    exp.columns = [c.strip('"') for c in exp.columns]
    a = sorted(_rows(got, columns, digits), key=_key)
    b = sorted(_rows(exp, columns, digits), key=_key)
    if a == b:
        return len(a), len(b), []
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_spark = [r for r in a if repr(r) not in sb][:5]
    only_sql = [r for r in b if repr(r) not in sa][:5]
    return len(a), len(b), [("spark", r) for r in only_spark] + [("sql", r) for r in only_sql]
