"""Table preparation rules on small rows made up for the test, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest

from loglens.functions.text import canonical_hex, is_blank
from loglens.operators import prepare


def test_blank(spark):
    values = ["", " \t", None, "a", " ", " a ", "\n"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r.b for r in df.select(is_blank("v").alias("b")).collect()]
    assert got == [True, True, True, False, False, False, True]


def test_clean_and_fill(spark):
    df = spark.createDataFrame([(1, " ", 5), (2, None, None), (3, " x ", 7)], "id BIGINT, s STRING, n INT")
    cleaned = {r.id: (r.s, r.n) for r in prepare.clean_missing_values(df).collect()}
    assert cleaned == {1: (None, 5), 2: (None, None), 3: (" x ", 7)}
    filled = {r.id: (r.s, r.n) for r in prepare.fill_missing_as_empty(df).collect()}
    assert filled == {"1": (" ", "5"), "2": ("", ""), "3": (" x ", "7")}


def test_canonical_hex(spark):
    cases = {"0xAB-cd": "abcd", "0X1F": "1f", "0x": "0", "xyz": "", " 0a1B ": "0a1b", "n/a": "a"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v STRING")
    got = {r.v: r.c for r in df.select("v", canonical_hex("v").alias("c")).collect()}
    assert got == {**cases, None: None}


def test_hex_groups(spark):
    df = spark.createDataFrame([("0xAB",), ("ab",), ("AB",), (None,), (None,)], "device_sn STRING")
    got = {r.device_id: (r.terms, r.spellings) for r in prepare.normalize_hex_ids(df).collect()}
    assert got == {"ab": (3, 3), None: (2, 0)}


def test_rules(spark):
    df = spark.createDataFrame([("12",), (None,), ("a12",), ("12\n",)], "phone STRING")
    counts = prepare.rule_counts(df, {"phone": r"\d+"}).first()
    assert (counts.checked, counts.failures) == (3, 2)
    valid, rejected = prepare.split_by_rules(df, {"phone": r"\d+"})
    assert valid.count() == 2
    assert {r.failed_rules[0] for r in rejected.collect()} == {"phone"}


def test_rules_bad_pattern_fails(spark):
    df = spark.createDataFrame([("12",)], "phone STRING")
    with pytest.raises(Exception):
        prepare.rule_counts(df, {"phone": "(unclosed"}).collect()


def test_text_bytes(spark):
    df = spark.createDataFrame([(1, "é次"), (1, None), (2, "ab")], "g INT, t STRING")
    got = {(r.g, r.column_name): (r.rows, r.total_bytes, r.max_bytes) for r in
           prepare.profile_text_bytes(df, "g", ["t"]).collect()}
    assert got == {(1, "t"): (2, 5, 5), (2, "t"): (1, 2, 2)}


def test_amounts(spark):
    cases = ["0.125", "-0.125", "1.718", "5e-2", "901", "abc", "", None, " 1", "1e30"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "term_id BIGINT, fee STRING")
    got = {r.fee: (r.amount, r.display) for r in prepare.standardize_amounts(df).collect()}
    assert got["0.125"] == (Decimal("0.13"), "0.12")
    assert got["-0.125"] == (Decimal("-0.13"), "-0.12")
    assert got["1.718"] == (Decimal("1.72"), "1.72")
    assert got["5e-2"] == (Decimal("0.05"), "0.05")
    assert got["901"] == (Decimal("901.00"), "901.00")
    for bad in ("abc", "", None, " 1", "1e30"):
        assert got[bad] == (None, "")


def test_timestamps(spark):
    rows = [(1, "20161018183650", 1500), (2, "2017-03-01 18:40:12", 1499), (3, "1488364812639", None),
            (4, "20171345250000", 0), (5, "201710181836", None), (6, None, None)]
    df = spark.createDataFrame(rows, "term_id BIGINT, paid_time STRING, start_ms BIGINT")
    got = {r.term_id: r for r in prepare.normalize_timestamps(df).collect()}
    assert got[1].paid_epoch_s == 1476815810 and got[1].paid_compact == "20161018183650"
    assert got[1].start_epoch_s == 2 and got[2].start_epoch_s == 1
    assert got[2].paid_ts == dt.datetime(2017, 3, 1, 18, 40, 12)
    assert got[3].paid_epoch_s == 1488364813
    assert got[4].paid_ts is None and got[5].paid_ts is None and got[6].paid_ts is None
    assert got[1].month_start == dt.datetime(1970, 1, 1)
    shanghai = {r.term_id: r for r in prepare.normalize_timestamps(df, zone="Asia/Shanghai").collect()}
    assert shanghai[1].paid_epoch_s == 1476815810 - 8 * 3600
    assert shanghai[1].paid_compact == "20161018183650"


def test_expiry(spark):
    start = int(dt.datetime(2023, 11, 30, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    leap = int(dt.datetime(2024, 2, 29, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(1, 1, start), (2, 3, leap), (3, None, leap), (4, 2, None)]
    df = spark.createDataFrame(rows, "term_id BIGINT, term_type INT, start_ms BIGINT")
    got = {r.term_id: r.expires_at for r in prepare.expiry_schedule(df).collect()}
    assert got[1] == dt.datetime(2024, 2, 29, 10)
    assert got[2] == dt.datetime(2025, 2, 28, 10)
    assert got[3] == dt.datetime(2025, 2, 28, 10)
    assert got[4] is None
