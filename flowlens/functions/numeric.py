"""Turning raw feature values into model numbers.

The model takes 32-bit floats. Anything that is not a plain decimal, and any
value whose 32-bit float is not finite, becomes 0 so a bad field never fails
the assembler or the forest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional point (or a point
# and digits), optional exponent. Spark's own number cast also accepts forms
# such as 1d, 1f, 0x1p3, NaN or Infinity; they are kept out by this pattern.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def finite_or_zero(value: Column) -> Column:
    """The value when finite; NaN, infinities and null become 0."""
    # NaN, infinities and null all fail the comparison and fall through to 0.
    return F.when(F.abs(value) < F.lit(float("inf")), value).otherwise(F.lit(0.0).cast("float"))


def is_plain_decimal(text: Column) -> Column:
    """True when the space-trimmed text is a plain decimal number."""
    return F.trim(text).rlike(PLAIN_DECIMAL)


def coerce_float_text(text: Column) -> Column:
    """Raw text to a 32-bit float: a plain decimal gives its value, anything else 0.

    The text is trimmed of spaces and parsed straight to float, so the result
    is the nearest 32-bit float of the decimal; an overflow such as 1e39 is
    not finite and gives 0.
    """
    trimmed = F.trim(text)
    parsed = F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("float"))
    return finite_or_zero(parsed).cast("float")


def clean_float(value: Column) -> Column:
    """A numeric column as a 32-bit float, with null, NaN and infinities as 0."""
    return finite_or_zero(value.cast("float")).cast("float")
