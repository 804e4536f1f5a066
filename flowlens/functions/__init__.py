"""Column expressions shared by the jobs: number coercion, text and time."""

from flowlens.functions.numeric import clean_float, coerce_float_text, finite_or_zero, is_plain_decimal
from flowlens.functions.text import format_percent, split_fields, strip_one_cr
from flowlens.functions.timefmt import parse_event_time

__all__ = [
    "clean_float",
    "coerce_float_text",
    "finite_or_zero",
    "format_percent",
    "is_plain_decimal",
    "parse_event_time",
    "split_fields",
    "strip_one_cr",
]
