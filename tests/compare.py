"""Result comparison for tests: Spark rows against DuckDB rows, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLE_NAMES = [
    "universities",
    "institutes",
    "departments",
    "org_documents",
    "specialties",
    "courses",
    "study_groups",
    "students",
    "classes",
    "schedule",
    "materials",
    "attendances",
    "teaching_days",
]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 9) -> str:
    a, b = multiset(spark_rows, digits), multiset(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark: {only_a}; only in sql: {only_b}"
    )
