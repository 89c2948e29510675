import os

from loglens.__main__ import main


def test_report_command_writes_parquet(spark, small_tables, scratch):
    out = os.path.join(scratch, "failed")
    assert main(["report", "failed_requests", small_tables, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["url", "hits"]


def test_failed_report_command_missing_input(spark, scratch, capsys):
    assert main(["failed-report", os.path.join(scratch, "missing"), os.path.join(scratch, "out")]) == 0
    assert "does not exist" in capsys.readouterr().err


def test_cluster_defaults_fill_only_unset(spark):
    from loglens.session import CLUSTER_DEFAULTS, apply_cluster_defaults

    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "64m")
    applied = apply_cluster_defaults(spark)
    assert key not in applied and spark.conf.get(key) == "64m"
    assert set(applied) <= set(CLUSTER_DEFAULTS)
    for k in [key, *applied]:
        if "stateStore" not in k:
            spark.conf.unset(k)
