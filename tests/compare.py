"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from crmlens.sources.tables import CRM_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in CRM_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalised(rows, digits: int = 6) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    got = [c.lower() for c in rel.columns]
    assert got == [c.lower() for c in columns], f"columns differ: {got} vs {columns}"
    return rel.fetchall()


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    left = normalised(spark_rows(spark_df), digits)
    right = normalised(duck_rows(con, sql, spark_df.columns), digits)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
