"""Row-set comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("feed_lines", "tsv_lines", "result_lines", "store_cells", "lookup_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def diff(df, con, sql: str, show: int = 5) -> str | None:
    """None when equal, else a short description of the differences."""
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"  only in spark: {only_a}\n  only in duckdb: {only_b}")
