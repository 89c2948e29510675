"""Byte and latency fields against a direct Python version of the rules, on generated field text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.functions.numbers import byte_count, seconds_to_ms


def python_bytes(t):
    if t == "-":
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    return None


def python_ms(t):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    ms = float(t) * 1000.0
    return math.trunc(ms) if abs(ms) < 9.2e18 else None


def test_fields_match_python(spark):
    samples = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet="0123456789.-+eNak", max_size=12))
    def collect(t):
        samples.append(t)

    collect()
    samples += ["1.001", "0.0019", "-", "NaN", "12k", "99999999999999999999", "0.", ".5", "-0.5"]
    df = spark.createDataFrame([(t,) for t in samples], "t STRING")
    rows = df.select("t", byte_count("t").alias("b"), seconds_to_ms("t").alias("ms")).collect()
    for r in rows:
        assert r.b == python_bytes(r.t), r.t
        assert r.ms == python_ms(r.t), r.t
