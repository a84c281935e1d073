"""Text expressions: word tokens for search and case-insensitive containment patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, combining marks and decimal
# digits, taken from lower-cased text. No stemming, stop words or Unicode
# normalisation: "Введение." gives "введение", "введению" stays its own token,
# and a spelling with a combining accent is a different token.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def tokens(text: Column | str) -> Column:
    """Array of the lower-cased word tokens of a text column (null for null text)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def term_tokens(term: str) -> Column:
    """Distinct tokens of a search term, as a constant array expression."""
    return F.array_distinct(tokens(F.lit(term)))


def contains_pattern(text: str) -> str:
    """LIKE pattern for "contains ``text``", with ``%`` and ``_`` kept as wildcards.

    A backslash makes the next character literal. Spark rejects a backslash
    before any character other than ``%``, ``_`` or a backslash, so such a
    backslash is dropped: the character after it is literal either way.
    """
    wrapped = f"%{text}%"
    out = []
    i = 0
    while i < len(wrapped):
        ch = wrapped[i]
        if ch == "\\" and i + 1 < len(wrapped):
            nxt = wrapped[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def ilike_contains(column: Column | str, text: str) -> Column:
    """Case-insensitive containment of ``text`` with SQL wildcards; null never matches."""
    c = F.col(column) if isinstance(column, str) else column
    return c.ilike(contains_pattern(text))
