"""Visits, numbered text lines, updated summaries, resumed topics and final windows, on small rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from loglens.operators import parse, visits
from loglens.plans import summary_jobs, text_ingest
from loglens.sources.catalog import save_as_table, table_row_counts
from loglens.sources.streams import MESSAGE_SCHEMA, landed_files
from loglens.streaming.final_windows import final_and_dropped_windows, run_final_window_counts
from loglens.streaming.positions import process_from_commits
from tests.conftest import lines_df


def access_line(time, url="/a", status="200", ip="10.0.0.1", tail=""):
    return f'{ip} - - [{time} +0000] "GET {url} HTTP/1.1" {status} 500 0.010{tail}'


def test_visits_cross_midnight_and_end_after_the_gap(spark):
    times = ["02/May/2017:23:40:00", "02/May/2017:23:59:59", "03/May/2017:00:29:58", "03/May/2017:00:59:58", "05/May/2017:10:00:00",
             "05/May/2017:10:00:00"]
    requests = parse.parse_access_log(lines_df(spark, [
        *[access_line(t, url=f"/{i % 2}", status="404" if i == 1 else "200") for i, t in enumerate(times)],
        access_line("junk"), access_line(times[0], ip="10.0.0.2")]))
    got = visits.client_sessions(requests).select(
        "ip", F.date_format("session_start", "dd HH:mm:ss"), F.date_format("session_end", "dd HH:mm:ss"), "requests", "urls", "failed")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("10.0.0.1", "02 23:40:00", "03 00:29:58", 3, 2, 1), ("10.0.0.1", "03 00:59:58", "03 00:59:58", 1, 1, 0),
        ("10.0.0.1", "05 10:00:00", "05 10:00:00", 2, 2, 0), ("10.0.0.2", "02 23:40:00", "02 23:40:00", 1, 1, 0)]


def test_broken_links(spark):
    tails = [' "http://x/?a=1" "agent"', ' "http://x/?a=1" "agent"', ' "-" "agent"', "", ' "" "agent"']
    lines = lines_df(spark, [access_line("02/May/2017:10:00:00", "/gone?r=1", "404", f"10.0.0.{i}", t) for i, t in enumerate(tails)]
                     + [access_line("02/May/2017:10:00:00", tail=tails[0])])
    assert [tuple(r) for r in visits.broken_link_sources(lines).collect()] == [("http://x/?a=1", "/gone", 2, 2)]


@pytest.mark.parametrize("split", ["700b", "64m"])
def test_line_numbers_do_not_depend_on_the_splits(spark, scratch, split):
    lines = [access_line("02/May/2017:10:00:00", f"/{i}") if i % 5 else "short" * (i % 3) for i in range(1, 301)]
    os.makedirs(f"{scratch}/text/source=%2Flogs%2Fh1")
    with open(f"{scratch}/text/source=%2Flogs%2Fh1/a.log", "w", newline="") as file:
        file.write("".join(line + ("\r\n" if i % 7 else "\n") for i, line in enumerate(lines)))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        got = text_ingest.ingest_text_logs(spark, f"{scratch}/text", f"{scratch}/requests", f"{scratch}/short")
        rows = {(r.source, r.line_no, r.url) for r in got.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert rows == {("/logs/h1", i, f"/{i}") for i in range(1, 301) if i % 5}
    assert spark.read.parquet(f"{scratch}/short").count() == 60


def test_lines_are_numbered_without_moving_them(spark, scratch):
    os.makedirs(f"{scratch}/text/source=h1")
    with open(f"{scratch}/text/source=h1/a.log", "w") as file:
        file.write("a\nb\n")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "-1")
        numbered = text_ingest.number_lines(spark.read.schema("value STRING, source STRING").text(f"{scratch}/text"))
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(tuple(r) for r in numbered.collect()) == [("h1", 1, "a"), ("h1", 2, "b")]
    finally:
        spark.conf.set(key, before)


def test_update_replaces_only_touched_days(spark, scratch):
    old = lines_df(spark, [access_line("01/May/2017:10:00:00"), access_line("02/May/2017:10:00:00")], "/h/access.log.2017-05-02-10")
    new = lines_df(spark, [access_line("02/May/2017:11:00:00"), access_line("bad", status="500")], "/h/access.log.2017-05-03-00")
    summary_jobs.write_daily_summary(old, f"{scratch}/summary")
    untouched = sorted(os.listdir(f"{scratch}/summary/day=2017-05-01"))
    for _ in range(2):
        rows = summary_jobs.update_daily_summary(old.union(new), F.col("log_file").endswith("03-00"), f"{scratch}/summary")
        assert [(str(r.day), r.url, r.views) for r in rows.collect()] == [("2017-05-02", "/a", 2)]
    assert sorted(os.listdir(f"{scratch}/summary/day=2017-05-01")) == untouched


def test_saved_tables_are_listed_with_their_rows(spark, scratch):
    spark.range(3).createOrReplaceTempView("not_a_saved_table")
    for name, n in (("Full", 3), ("nothing", 0)):
        save_as_table(spark.range(n), "listed_tables", name, database_location=f"{scratch}/database")
    assert sorted(tuple(r) for r in table_row_counts(spark, "listed_tables").collect()) == [("full", 3), ("nothing", 0)]


def _messages(spark, rows):
    """``(partition, offset, value, second)`` as records of one topic."""
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT, value STRING, second BIGINT")
    return df.select(F.lit("k").alias("key"), "value", F.lit("t").alias("topic"), "partition", "offset",
                     F.timestamp_seconds("second").alias("timestamp"))


def test_second_run_finds_nothing_to_process(spark, scratch):
    messages = _messages(spark, [(0, 5, "a b", 0), (0, 6, "b", 0), (0, 6, "b", 0), (1, 3, "c", 0), (2, 1, "d", 0)])
    commits = spark.createDataFrame([("g", "t", 0, 6), ("g", "t", 2, 9), ("other", "t", 0, 1)],
                                    "group_id STRING, topic STRING, partition INT, next_offset BIGINT")
    first = process_from_commits(messages, commits, "t", "g", f"{scratch}/1")
    assert sorted(tuple(r) for r in first.collect()) == [(0, 6, 1, 7), (1, 4, 0, 4), (2, 9, 0, 9)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/1/words").collect()] == [("b", 1)]
    commits = spark.read.parquet(f"{scratch}/1/commits")
    assert commits.count() == 4
    second = process_from_commits(messages, commits, "t", "g", f"{scratch}/2")
    assert sorted(tuple(r) for r in second.collect()) == [(0, 7, 0, 7), (1, 4, 0, 4), (2, 9, 0, 9)]


def test_windows_are_final_once(spark, scratch):
    landings = [[(0, 1, "", 10), (0, 2, "", 100)], [(0, 3, "", 29), (0, 4, "", 65), (0, 5, "", 200)], [(0, 6, "", 95), (0, 7, "", 199)]]
    for number, rows in enumerate(landings):
        _messages(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/landing-{number}")
        run_final_window_counts(landed_files(spark, f"{scratch}/in/landing-*", MESSAGE_SCHEMA), f"{scratch}/out", "t", lateness_seconds=60)
    got = final_and_dropped_windows(spark, f"{scratch}/out").select("output", F.unix_seconds("window_start"), "records")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("dropped", 0, 1), ("dropped", 90, 1), ("final", 0, 1), ("final", 60, 1), ("final", 90, 1)]
