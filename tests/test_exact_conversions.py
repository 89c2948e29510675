"""Amounts round once from their text, and instants don't pass through the session's wall clock."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loglens import session
from loglens.functions.times import request_instant
from loglens.operators import prepare
from loglens.plans import report_jobs


@pytest.mark.parametrize("text, amount, display", [
    ("0.1249999999999999999999", "0.12", "0.12"),
    ("0.1349999999999999999999", "0.13", "0.13"),
    ("0.125", "0.13", "0.12"),
    ("0.12500000000000000000001", "0.13", "0.13"),
    ("-0.125", "-0.13", "-0.12"),
    ("5e-2", "0.05", "0.05"),
    ("1.3499999999999999999999e-1", "0.13", "0.13"),
    ("1.35000000000000000000001e-1", "0.14", "0.14"),
    ("1.2500e-1", "0.13", "0.12"),
    ("12500E-5", "0.13", "0.12"),
    ("0.00125e+2", "0.13", "0.12"),
    ("-125e-3", "-0.13", "-0.12"),
    ("5e-3", "0.01", "0.00"),
    ("0e5", "0.00", "0.00"),
    ("1e-999", "0.00", "0.00"),
    ("1e999", None, ""),
    ("901", "901.00", "901.00"),
    ("12\n", None, ""),
    (".5", None, ""),
    (None, None, ""),
])
def test_amounts(spark, text, amount, display):
    row = prepare.standardize_amounts(spark.createDataFrame([(1, text)], "term_id BIGINT, fee STRING")).first()
    assert (row.amount, row.display) == (amount and Decimal(amount), display)


def test_repeated_hour_of_a_new_york_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, 1, 1509863400000, "20171105063000"), (2, 1, 1509859800000, "20171105053000")]
        df = spark.createDataFrame(rows, "term_id BIGINT, term_type INT, start_ms BIGINT, paid_time STRING")
        got = prepare.normalize_timestamps(df).orderBy("term_id").select("paid_epoch_s", "start_epoch_s", "paid_compact")
        assert [tuple(r) for r in got.collect()] == [
            (1509863400, 1509863400, "20171105063000"), (1509859800, 1509859800, "20171105053000")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("stamp", ["2/May/2017:10:00:00", "002/May/2017:10:00:00", "12/MAY/2017:10:00:00"])
def test_loose_stamps_are_not_times(spark, stamp):
    assert spark.range(1).select(request_instant(F.lit(stamp), F.lit("+0000"))).first()[0] is None


def test_ingest_of_nothing_and_of_unknown_days(spark, tmp_path):
    line = 'a - - [not-a-time +0000] "GET /x HTTP/1.1" 200 5 0.1'
    for name, values in (("empty", []), ("undated", [line])):
        lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "log_file STRING, line_no BIGINT, value STRING")
        report_jobs.ingest_access_log(lines, str(tmp_path / name), str(tmp_path / f"{name}-short"))
        table = report_jobs.read_request_table(spark, str(tmp_path / name))
        assert dict(table.dtypes)["day"] == "date" and table.count() == len(values)


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    spark = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(spark)
