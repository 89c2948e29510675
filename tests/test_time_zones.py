"""Results do not depend on the session time zone: days come from the report zone, epochs are instants."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import parse, prepare
from tests.conftest import lines_df
from tests.test_golden_log import GOLDEN


@pytest.fixture()
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda zone: spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.session.timeZone", before)


def _days(spark, report_tz):
    df = parse.request_day(lines_df(spark, GOLDEN), report_tz)
    return sorted((r.line_no, r.day, r.epoch) for r in df.select("line_no", "day", F.unix_seconds("ts").alias("epoch")).collect())


def _terms(spark, zone):
    rows = [(1, 1, 1701338400000, "20161018183650"), (2, 2, 1709200800000, "2017-03-01 18:40:12")]
    df = spark.createDataFrame(rows, "term_id BIGINT, term_type INT, start_ms BIGINT, paid_time STRING")
    times = prepare.normalize_timestamps(df, zone).select(
        "term_id", "paid_epoch_s", "paid_compact", F.unix_seconds("month_start").alias("month"))
    expiry = prepare.expiry_schedule(df, zone).select("term_id", F.unix_seconds("expires_at").alias("expires"))
    return sorted(map(tuple, times.join(expiry, "term_id").collect()))


@pytest.mark.parametrize("session_zone", ["America/New_York", "Asia/Kolkata"])
def test_session_zone_does_not_change_results(spark, other_zone, session_zone):
    base_days = {tz: _days(spark, tz) for tz in ("UTC", "Asia/Shanghai")}
    base_terms = {tz: _terms(spark, tz) for tz in ("UTC", "America/Los_Angeles")}
    other_zone(session_zone)
    for tz, expected in base_days.items():
        assert _days(spark, tz) == expected
    for tz, expected in base_terms.items():
        assert _terms(spark, tz) == expected
