"""Scalar column expressions used across the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def share(attended: Column | str, total: Column | str) -> Column:
    """Unrounded attended / total as a double; 0.0 when total is 0 or null."""
    return F.coalesce(F.try_divide(_c(attended).cast("double"), _c(total)), F.lit(0.0))


def attendance_percent(attended: Column | str, total: Column | str) -> Column:
    """100 * attended / total, rounded half-to-even to 2 places; 0.0 when total is 0.

    The multiplication comes first so that exact halves (1 of 32 is 3.125) stay
    exact and round to even (3.12).
    """
    pct = F.try_divide(F.lit(100.0) * _c(attended).cast("double"), _c(total))
    return F.coalesce(F.bround(pct, 2), F.lit(0.0))


def iso_date(d: Column | str) -> Column:
    """Date as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(_c(d), "yyyy-MM-dd")


def topic(title: Column | str) -> Column:
    """The topic of a class title: the text before its first comma."""
    return F.substring_index(_c(title), ",", 1)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A repeatable draw in [0, 1) from the seed, a purpose label and row keys.

    It depends only on its inputs, never on partitioning or task order, so a
    rerun or a retried task draws the same numbers.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_c(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
