"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("legacy_users", "profile_attributes", "user_profiles", "profile_fields", "resume_marks")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    try:
        if v != v:
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    table = duck(folder, sql)
    if hasattr(table, "read_all"):
        table = table.read_all()
    exp = sorted((tuple(_norm(x) for x in rec.values()) for rec in table.to_pylist()), key=_key)
    if list(spark_df.columns) != list(table.column_names):
        return False, f"columns differ: {spark_df.columns} vs {table.column_names}"
    if got != exp:
        gs, es = set(got), set(exp)
        return False, (f"rows differ: {len(got)} vs {len(exp)}; only spark {list(gs - es)[:3]}; "
                       f"only duckdb {list(es - gs)[:3]}")
    return True, f"{len(got)} rows match"
