"""Column expressions shared by the operators: tokens, patterns, percentages, dates, draws."""

from rollcall.functions.expressions import (
    attendance_percent,
    iso_date,
    share,
    topic,
    uniform,
)
from rollcall.functions.text import contains_pattern, ilike_contains, term_tokens, tokens

__all__ = [
    "attendance_percent",
    "contains_pattern",
    "ilike_contains",
    "iso_date",
    "share",
    "term_tokens",
    "tokens",
    "topic",
    "uniform",
]
