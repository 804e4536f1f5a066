"""Message decoding against a plain-Python decoder, and replay encoding round trips."""

import datetime as dt
import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.functions import coerce_float_text
from flowlens.functions.text import split_fields
from tests.conftest import tables_dir

PLAIN = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
STAMP = re.compile(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}")


def py_number(value):
    if isinstance(value, bool) or value is None:
        return 0.0
    if isinstance(value, (int, float)):
        f = np.float32(value) if math.isfinite(float(value)) and abs(float(value)) < 1e39 else np.float32("inf")
    elif isinstance(value, str) and PLAIN.fullmatch(value.strip(" ")):
        f = np.float32(float(value.strip(" ")))
    else:
        return 0.0
    return float(f) if np.isfinite(f) else 0.0


def py_object(value):
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def py_time(text):
    if not isinstance(text, str) or not STAMP.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def messages_frame(scale):
    frame = pd.read_parquet(f"{tables_dir(scale)}/flow_messages.parquet")
    return frame.drop_duplicates(["msg_partition", "msg_offset"])


def test_one_carriage_return_is_removed_and_numbers_end_where_the_text_does(spark):
    rows = spark.createDataFrame([("a,b\r\r", "5\r"), ("a,b\r", "5\n"), ("a,b", " 5 ")], "line string, number string")
    got = rows.select(split_fields(F.col("line")).alias("f"), coerce_float_text(F.col("number")).alias("n")).collect()
    assert [(r["f"], r["n"]) for r in got] == [(["a", "b\r"], 0.0), (["a", "b"], 0.0), (["a", "b"], 5.0)]
