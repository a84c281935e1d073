"""Row filters: periods, text containment, calendar and rows added since a load."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import ilike_contains


def filter_period(rows: DataFrame, start: str, end: str, column: str = "start_time") -> DataFrame:
    """Rows with ``column`` between start and end, both days included; nulls dropped."""
    return rows.filter(F.col(column).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def filter_contains_ci(rows: DataFrame, column: str, text: str) -> DataFrame:
    """Case-insensitive containment with ``%``/``_`` wildcards; null never matches."""
    return rows.filter(ilike_contains(column, text))


def filter_year(rows: DataFrame, year: int, column: str = "date") -> DataFrame:
    """Rows dated in a calendar year, written as a date range so it reaches the scan."""
    lo = _dt.date(int(year), 1, 1).isoformat()
    hi = _dt.date(int(year), 12, 31).isoformat()
    return filter_period(rows, lo, hi, column)


def check_semester(semester: int | None) -> None:
    if semester is not None and semester not in (1, 2):
        raise ValueError(f"semester must be 1 or 2, not {semester!r}")


def filter_semester(rows: DataFrame, semester: int, column: str = "date") -> DataFrame:
    """Semester 1 keeps January to June, semester 2 July to December; null dates fail."""
    check_semester(semester)
    lo, hi = (1, 6) if semester == 1 else (7, 12)
    return rows.filter(F.month(F.col(column)).between(lo, hi))


def filter_optional(
    classes: DataFrame,
    year: int | None = None,
    semester: int | None = None,
    requirements: str | None = None,
) -> DataFrame:
    """AND only the filters given; an empty requirements text means no filter."""
    check_semester(semester)
    out = classes
    if year is not None and semester is not None:
        # One half-year of one year: a single date range, which reaches the scan.
        first, last = ((1, 1), (6, 30)) if semester == 1 else ((7, 1), (12, 31))
        lo = _dt.date(int(year), *first).isoformat()
        hi = _dt.date(int(year), *last).isoformat()
        out = filter_period(out, lo, hi, "date")
    elif year is not None:
        out = filter_year(out, year)
    elif semester is not None:
        out = filter_semester(out, semester)
    if requirements:
        out = filter_contains_ci(out, "requirements", requirements)
    return out


def rows_since(rows: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Rows whose key exceeds the largest key of ``before`` (0 when it is empty)."""
    marker = before.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).select("m").scalar()
    return rows.filter(F.col(key) > marker)
