"""Space tokenising on made-up lines."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions.tokens import token_array, token_count


def java_split(s: str) -> list[str]:
    """Single-space split that drops trailing empty tokens; an empty string is one empty token."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = ["", "   ", "a b ", " a", "a  b", "a\tb c", "x", "a b c  ", "\t", " \t "]


def test_edge_cases(spark):
    df = spark.createDataFrame([(v,) for v in CASES], "value STRING")
    got = df.select("value", token_array("value").alias("t"), token_count("value").alias("n")).collect()
    for row in got:
        assert row.t == java_split(row.value), row.value
        assert row.n == len(java_split(row.value)), row.value


def test_null_value(spark):
    df = spark.createDataFrame([(None,)], "value STRING")
    row = df.select(token_array("value").alias("t"), token_count("value").alias("n")).first()
    assert row.t is None and row.n is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t", max_size=12), min_size=1, max_size=20))
def test_count_matches_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    rows = df.select("value", F.size(token_array("value")).alias("s"), token_count("value").alias("n")).collect()
    for r in rows:
        assert r.n == r.s == len(java_split(r.value))
