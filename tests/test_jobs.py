"""Batch jobs over small inputs made up for the test (golden log lines, entries, file names)."""

import os

import pytest

from loglens.plans import report_jobs
from loglens.plans.registry import analysis_names, register_analysis, run_analysis
from loglens.plans.report_jobs import ReportEntry, entry_status, run_failed_request_report, source_filter
from loglens.operators import layout, parse
from tests.conftest import lines_df
from tests.test_golden_log import GOLDEN


def test_failed_report_job_writes_folder(spark, scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "access.log.1"), "w") as f:
        f.write("\n".join(GOLDEN + GOLDEN[5:6]) + "\n")
    out = os.path.join(scratch, "out")
    result = run_failed_request_report(spark, logs, out)
    assert [(r.seq, r.url, r.hits) for r in result.collect()] == [
        (1, "/missing", 2), (2, "/static/a.css?version=3%20b", 1)]
    written = spark.read.text(os.path.join(out, "failedRequest")).collect()
    assert [r.value for r in written] == [
        "Failed request list: (/missing,2)", "Failed request list: (/static/a.css?version=3%20b,1)"]
    with pytest.raises(Exception):
        run_failed_request_report(spark, logs, out)


def test_failed_report_job_missing_input(spark, scratch):
    assert run_failed_request_report(spark, os.path.join(scratch, "nope"), os.path.join(scratch, "out")) is None
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_entry_status():
    entries = [ReportEntry(2, "B", "access_reports", "/x"), ReportEntry(1, "A", "ip_hits", "/x"),
               ReportEntry(3, "A", "ip_hits", "/y"), ReportEntry(4, "C", "nope", "/x")]
    assert entry_status(entries) == {1: "ran", 2: "ran", 3: "duplicate_topic", 4: "unknown_analysis"}


def test_source_filter(spark):
    files = ["/data/accesslog/h1/error.log.1", "/data/accesslog/h1/access.log.1", "/data/accesslog/h1/x/error.log.2",
             "/data/other/h1/error.log.1"]
    df = spark.createDataFrame([(f,) for f in files], "log_file STRING")
    glob = [r.log_file for r in df.where(source_filter("/data/accesslog/*/error.log.*")).collect()]
    prefix = [r.log_file for r in df.where(source_filter("/data/accesslog/")).collect()]
    assert glob == ["/data/accesslog/h1/error.log.1"]
    assert prefix == files[:3]


def test_registry(spark):
    @register_analysis("methods_seen")
    def methods_seen(parsed):
        return parsed.select("method").distinct()

    assert "methods_seen" in analysis_names()
    parsed = parse.parse_access_log(lines_df(spark, GOLDEN))
    assert sorted(r.method for r in run_analysis(parsed, "methods_seen").collect()) == ["GET", "HEAD", "POST"]
    with pytest.raises(KeyError):
        run_analysis(parsed, "unknown")


def test_ingest_partitions_by_day_and_prunes(spark, scratch):
    from loglens.plans.report_jobs import ingest_access_log, read_request_table

    base = lines_df(spark, GOLDEN)
    lines = base.unionAll(base.where("line_no <= 2"))  # lines 1 and 2 shipped twice
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    ingest_access_log(lines, table, quarantine)
    ingest_access_log(lines, table, quarantine)
    days = sorted(d for d in os.listdir(table) if d.startswith("day="))
    assert days == ["day=2017-05-02", "day=2017-05-11", "day=2017-05-12", "day=__HIVE_DEFAULT_PARTITION__"]
    assert read_request_table(spark, table).count() == 8
    may2 = read_request_table(spark, table, "2017-05-02", "2017-05-02")
    assert may2.count() == 3
    assert "PartitionFilters: [isnotnull(day" in may2._jdf.queryExecution().executedPlan().toString()
    assert [r.line_no for r in spark.read.parquet(quarantine).collect()] == [9]


def test_ingest_drops_copies_after_lines_are_dealt_out(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(report_jobs, "write_day_partitioned", lambda df, *args, **kwargs: written.append(df))
    report_jobs.ingest_access_log(lines_df(spark, GOLDEN), f"{scratch}/t", f"{scratch}/q")
    reading = written[0]._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert len(reading) == 2 and "Aggregate" in reading[0] and "Aggregate" not in reading[1]


def test_long_logs_are_dealt_into_more_partitions(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(layout, "LINES_PER_PARTITION", 5, raising=False)
    monkeypatch.setattr(report_jobs, "write_day_partitioned", lambda df, *args, **kwargs: written.append(df))
    lines = lines_df(spark, [GOLDEN[0]] * 96)
    report_jobs.ingest_access_log(lines.unionAll(lines.where("line_no = 1")), f"{scratch}/t", f"{scratch}/q")
    assert written[0].rdd.getNumPartitions() == 20 and written[0].count() == 96


def test_configured_run_writes_ordered_report_folders(spark, scratch):
    from loglens.plans.report_jobs import run_configured_reports

    lines = lines_df(spark, GOLDEN)
    entries = [ReportEntry(1, "Clients", "ip_hits", "/data/accesslog/"),
               ReportEntry(2, "Console", "access_reports", "/data/accesslog/h1/")]
    out = os.path.join(scratch, "reports")
    result = {r.job_id: r for r in run_configured_reports(spark, entries, lines, out, echo=False).collect()}
    assert (result[1].source_lines, result[1].report_rows) == (9, 4)
    assert result[2].source_lines == 9

    def folder(*parts):
        return [r.value for r in spark.read.text(os.path.join(out, *parts)).collect()]

    assert folder("Clients", "ipHits") == [
        "Count the same ip request result:(192.0.2.3,1)", "Count the same ip request result:(192.0.2.10,2)",
        "Count the same ip request result:(192.0.2.2,2)", "Count the same ip request result:(192.0.2.1,3)"]
    assert folder("Console", "successAjax") == [
        "Success ajax request list: (/api/list.action,3)", "Success ajax request list: (/q.spr?,1)"]
    assert folder("Console", "dataUsage")[0] == "null\t/ping\t0.0KB"
    assert folder("Console", "pvAverageTime")[1] == "2017-05-02\t/api/list.action\t3次\t505ms"
