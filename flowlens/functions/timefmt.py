"""Parsing the flow timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.schema import EVENT_TIME_FORMAT


def parse_event_time(text: Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Parse flow timestamp text as a UTC instant; null when it does not fit.

    A fixed +0000 offset is appended before parsing, so the instant does not
    depend on the session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
