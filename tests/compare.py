"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

# Columns whose value is the time of the run, not a function of the data.
CLOCK_COLUMNS = {"dbt_loaded_at", "ingested_at"}

LANDING_TABLES = ["raw_orders", "raw_products", "raw_customers", "order_messages", "landed_files"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _json_norm(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except (ValueError, TypeError):
        return v


def rows_of_spark(df, columns, json_columns=()):
    out = []
    for r in df.select(*columns).collect():
        d = r.asDict()
        out.append(tuple(_norm(_json_norm(d[c]) if c in json_columns else d[c]) for c in columns))
    return out


def rows_of_duck(con, sql, columns, json_columns=()):
    rel = con.execute(f"select {', '.join(columns)} from ({sql}) q")
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(_json_norm(v) if c in json_columns else v) for c, v in zip(columns, r)))
    return out


def diff(spark_df, con, sql, json_columns=(), ignore=(), tolerance=0.0):
    """Multiset difference between the Spark rows and the SQL rows."""
    columns = [c for c in spark_df.columns if c not in CLOCK_COLUMNS and c not in ignore]
    a = Counter(rows_of_spark(spark_df, columns, json_columns))
    b = Counter(rows_of_duck(con, sql, columns, json_columns))
    if tolerance:
        a = Counter({tuple(round(x, 2) if isinstance(x, float) else x for x in k): n for k, n in a.items()})
        b = Counter({tuple(round(x, 2) if isinstance(x, float) else x for x in k): n for k, n in b.items()})
    return columns, a - b, b - a
