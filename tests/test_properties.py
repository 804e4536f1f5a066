"""Generated inputs checked against plain-Python statements of the same rules."""

import re
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens.functions import coerce_float_text, format_percent

PLAIN = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")

digits = st.text(alphabet="0123456789", min_size=0, max_size=6)
tokens = st.one_of(
    st.builds(
        lambda pad1, sign, whole, dot, frac, exp, pad2: f"{pad1}{sign}{whole}{dot}{frac}{exp}{pad2}",
        st.sampled_from(["", " ", "  "]),
        st.sampled_from(["", "+", "-"]),
        digits,
        st.sampled_from(["", "."]),
        digits,
        st.sampled_from(["", "e5", "E-3", "e+40", "e39", "e", "e-50", "d", "f"]),
        st.sampled_from(["", " "]),
    ),
    st.text(alphabet="0123456789.eE+-_xabcdfnINFaity ", max_size=8),
)


def python_value(token: str) -> float:
    text = token.strip(" ")
    if not PLAIN.fullmatch(text):
        return 0.0
    with np.errstate(over="ignore"):
        value = np.float32(float(text)) if abs(float(text)) < 1e39 else np.float32("inf")
    return float(value) if np.isfinite(value) else 0.0


@settings(max_examples=5, deadline=None)
@given(st.lists(tokens, min_size=50, max_size=200))
def test_feature_text_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(coerce_float_text(F.col("t"))).collect()]
    expected = [python_value(t) for t in batch]
    for token, g, e in zip(batch, got, expected):
        assert g == e or abs(g - e) <= 1e-6 * abs(e), token


def python_percent(correct: int, total: int):
    if total == 0:
        return None
    tenths = (Fraction(2000 * correct + total, 2 * total)).__floor__()
    return f"{tenths // 10}.{tenths % 10}%"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=20, max_size=100))
def test_percent_rule(spark, pairs):
    pairs = [(min(c, t), t) for c, t in pairs]
    df = spark.createDataFrame(pairs, "c long, t long")
    got = [r[0] for r in df.select(format_percent(F.col("c"), F.col("t"))).collect()]
    assert got == [python_percent(c, t) for c, t in pairs]
