"""Text helpers: replay line splitting and percent formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a replay line on every separator with no quote handling.

    Empty fields are kept: an empty line gives one empty field and n
    separators give n + 1 fields.
    """
    return F.split(strip_one_cr(line), _regex_literal(separator), -1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def format_percent(correct: Column, total: Column) -> Column:
    """A ratio as percent text with one decimal, rounded half up exactly.

    tenths = floor((2000 * correct + total) / (2 * total)), so 23/80 gives
    '28.8%' and 1/16 gives '6.3%'. Integer arithmetic avoids the binary
    rounding of floats; the result is null when total is 0 or null.
    """
    c = correct.cast("long")
    t = total.cast("long")
    tenths = F.when(t > 0, _floor_div(F.lit(2000) * c + t, F.lit(2) * t))
    return F.when(
        tenths.isNotNull(),
        F.concat(
            _floor_div(tenths, F.lit(10)).cast("string"),
            F.lit("."),
            (tenths % 10).cast("string"),
            F.lit("%"),
        ),
    )


def _floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact integer division of non-negative longs."""
    return ((numerator - numerator % denominator) / denominator).cast("long")
