"""Helpers that compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from marketlens.schemas import RAW_TABLES


def duckdb_rows(folder: str, sql: str, *others: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run in DuckDB with the raw tables, and ``others``, registered as views."""
    con = duckdb.connect()
    try:
        for name in (*RAW_TABLES, *others):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        cursor = con.execute(sql)
        names = [d[0] for d in cursor.description]
        return names, cursor.fetchall()
    finally:
        con.close()


def _normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, Decimal):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, tolerance: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def differences(spark_rows, duck_rows, tolerance: float = 1e-9, limit: int = 5) -> list[str]:
    """Row-multiset differences between two results, as readable lines; empty when equal."""
    left = sorted((tuple(_normal(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_normal(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return [f"row counts differ: spark {len(left)} vs duckdb {len(right)}"]
    problems = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, tolerance) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= limit:
                break
    return problems
