"""Stream jobs fed one landed file per trigger, stopped and restarted from their checkpoints.

All records and log lines here are made up for the test.
"""

import datetime as dt
import os

import pytest

from loglens.sinks.snapshots import publish_counts
from loglens.sources import snapshots
from loglens.sources.snapshots import complete_batches, load_snapshot
from loglens.sources.streams import LINE_SCHEMA, MESSAGE_SCHEMA, landed_files
from loglens.streaming import jobs
from loglens.streaming import transforms as T
from loglens.streaming.runner import latest_per_key, read_versions, run_to_end

BATCHES = ["a b a", "b c", "a a"]
AFTER_RESTART = "c"


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _record(offset, value, topic="device-notes", partition=0):
    return (None, value, topic, partition, offset, dt.datetime(2017, 5, 1) + dt.timedelta(seconds=offset))


def _messages(spark, landing):
    return landed_files(spark, landing + "/*", MESSAGE_SCHEMA, max_files_per_trigger=1)


def test_running_and_batch_counts_across_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for i, value in enumerate(BATCHES):
        _land(spark, landing, f"b{i}", [_record(i, value)], MESSAGE_SCHEMA)
    snaps, ckpt = f"{scratch}/snapshots", f"{scratch}/ckpt"
    per_batch, ckpt_b = f"{scratch}/per_batch", f"{scratch}/ckpt_b"

    def run():
        jobs.publish_running_counts(_messages(spark, landing), ckpt, snaps)
        lines = T.of_topic(_messages(spark, landing), "device-notes").select("value")
        run_to_end(lines, ckpt_b, "append", foreach_batch=jobs.batch_word_counts_step(per_batch))

    run()
    assert complete_batches(spark, snaps) == [0, 1, 2]
    assert {r.word: r.n for r in load_snapshot(spark, snaps).collect()} == {"a": 4, "b": 2, "c": 1}
    first = {r.word: r.n for r in spark.read.parquet(f"{snaps}/batch_id=0").collect()}
    assert first == {"a": 2, "b": 1}

    _land(spark, landing, "b3", [_record(3, AFTER_RESTART)], MESSAGE_SCHEMA)
    run()
    assert {r.word: r.n for r in load_snapshot(spark, snaps).collect()} == {"a": 4, "b": 2, "c": 2}
    counts = spark.read.parquet(per_batch).collect()
    by_batch = {}
    for r in counts:
        by_batch.setdefault(r.batch_id, {})[r.word] = r.n
    assert by_batch == {0: {"a": 2, "b": 1}, 1: {"b": 1, "c": 1}, 2: {"a": 2}, 3: {"c": 1}}


@pytest.mark.parametrize("with_marks", [False, True])
def test_topic_job_counts_each_record_once(spark, scratch, with_marks):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "b0", [_record(0, "a b a"), _record(1, "b c", partition=1)], MESSAGE_SCHEMA)
    _land(spark, landing, "b1", [_record(2, "a a"), _record(5, "skip", topic="access-lines")], MESSAGE_SCHEMA)
    snaps, offsets, ckpt = f"{scratch}/snaps", f"{scratch}/offsets", f"{scratch}/ckpt"
    marks = f"{scratch}/marks" if with_marks else None
    jobs.run_topic_word_count_job(_messages(spark, landing), ckpt, snaps, offsets, marks=marks)
    assert {r.word: r.n for r in load_snapshot(spark, snaps).collect()} == {"a": 4, "b": 2, "c": 1}
    # A repeated delivery of offset 2 arrives with a new record after the restart.
    _land(spark, landing, "b2", [_record(2, "a a"), _record(3, "c"), _record(3, "c")], MESSAGE_SCHEMA)
    jobs.run_topic_word_count_job(_messages(spark, landing), ckpt, snaps, offsets, marks=marks)
    assert {r.word: r.n for r in load_snapshot(spark, snaps).collect()} == {"a": 4, "b": 2, "c": 2}
    starts = {(r.batch_id, r.partition): r.start_offset for r in spark.read.parquet(offsets).collect()}
    assert starts[(0, 0)] == 0 and starts[(0, 1)] == 1 and starts[(1, 0)] == 2
    # The report shows the batch as delivered, replayed offset included.
    assert starts[(2, 0)] == (2 if with_marks else 3)


def test_window_counts_include_late_records(spark, scratch):
    landing = os.path.join(scratch, "landing")
    recs = [_record(o, "x", topic="access-lines") for o in (0, 29, 30, 95)]
    _land(spark, landing, "b0", recs, MESSAGE_SCHEMA)
    _land(spark, landing, "b1", [_record(1, "late", topic="access-lines")], MESSAGE_SCHEMA)
    stream = T.window_counts(_messages(spark, landing))
    run_to_end(stream, f"{scratch}/ckpt", "update", foreach_batch=jobs.publisher(f"{scratch}/changes"))
    changes = read_versions(spark, f"{scratch}/changes", "window_start TIMESTAMP, window_end TIMESTAMP, records BIGINT")
    got = {r.window_start.second + 60 * r.window_start.minute: r.records
           for r in latest_per_key(changes, ["window_start"], ["window_end", "records"]).collect()}
    assert got == {0: 3, 30: 1, 90: 1}


def test_incremental_ingest_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    good = 'h - - [02/May/2017:02:49:39 +0000] "GET /a HTTP/1.1" 200 1 0.1'
    _land(spark, landing, "f0", [("f", 1, good), ("f", 2, "short"), ("f", 3, good)], LINE_SCHEMA)
    table, quarantine, ckpt = f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt"

    def run():
        lines = landed_files(spark, landing + "/*", LINE_SCHEMA, max_files_per_trigger=1)
        jobs.run_incremental_ingest(lines, table, quarantine, ckpt)

    run()
    # The forwarder ships line 3 and the short line again, next to a new line.
    _land(spark, landing, "f1", [("f", 3, good), ("f", 2, "short"), ("f", 4, good)], LINE_SCHEMA)
    run()
    assert sorted(r.line_no for r in spark.read.parquet(table).collect()) == [1, 3, 4]
    assert [r.line_no for r in spark.read.parquet(quarantine).collect()] == [2]


def test_incremental_ingest_deals_out_a_large_file(spark, scratch, monkeypatch):
    parts = []
    seen_with = jobs.seen_with
    monkeypatch.setattr(jobs, "seen_with", lambda seen, batch, *a: parts.append(batch.rdd.getNumPartitions()) or seen_with(seen, batch, *a))
    _land(spark, f"{scratch}/landing", "f0", [("f", i, "short") for i in range(20)], LINE_SCHEMA)
    lines = landed_files(spark, f"{scratch}/landing/*", LINE_SCHEMA)
    jobs.run_incremental_ingest(lines, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt")
    assert parts == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 20


def test_versions_hold_changes_and_are_merged(spark, scratch, monkeypatch):
    """Every batch writes its own words only, every second one merges, and few versions give the totals."""
    monkeypatch.setattr(snapshots, "MERGE_EVERY", 2)
    folder, total = f"{scratch}/counts", {}
    for i in range(11):
        batch = {f"w{i}": 1, "all": 2, f"w{i // 3}": 5}
        total = {w: total.get(w, 0) + batch.get(w, 0) for w in {*total, *batch}}
        rows = spark.createDataFrame(list(batch.items()), "word STRING, n BIGINT")
        for _ in range(2 if i in (3, 6) else 1):  # a batch that runs again adds nothing
            publish_counts(rows, folder, i, "n")
        assert {r.word: r.n for r in load_snapshot(spark, folder).collect()} == total
    assert snapshots.covering_versions(10) == [10, 9, 7]
    assert {r.word for r in spark.read.parquet(f"{folder}/batch_id=10").collect()} == {"w10", "all", "w3"}
    assert {r.word: r.n for r in load_snapshot(spark, folder, before_batch=1).collect()} == {"w0": 5, "all": 2}


def test_few_versions_cover_any_number_of_batches():
    for last in [*range(600), 10**6]:
        versions = snapshots.covering_versions(last)
        assert sum(map(snapshots.covered_batches, versions)) == last + 1
        assert len(versions) <= 7 * 7


def test_final_windows_wait_for_watermark(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "b0", [_record(o, "x", topic="access-lines") for o in (0, 31, 3600)], MESSAGE_SCHEMA)
    _land(spark, landing, "b1", [_record(7300, "x", topic="access-lines")], MESSAGE_SCHEMA)
    folder = f"{scratch}/windows"
    jobs.final_window_counts(_messages(spark, landing), folder, f"{scratch}/ckpt", lateness="1 hour")
    got = sorted((r.window_start.hour * 3600 + r.window_start.minute * 60 + r.window_start.second, r.records)
                 for r in spark.read.parquet(folder).collect())
    assert got == [(0, 1), (30, 1), (3600, 1)]


def test_kafka_decoding_on_static_rows(spark):
    from loglens.sources.streams import decode_kafka_records, kafka_options

    raw = spark.createDataFrame(
        [(None, bytearray(b"a b"), "device-notes", 3, 17, dt.datetime(2017, 5, 1))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    row = decode_kafka_records(raw).first()
    assert (row.key, row.value, row.partition, row.offset) == (None, "a b", 3, 17)
    opts = kafka_options("b1:9092", "device-notes", group_id="g")
    assert opts["subscribe"] == "device-notes" and opts["startingOffsets"] == "latest"
    assert opts["kafka.group.id"] == "g"


def test_hourly_views_with_lateness_bound(spark, scratch):
    landing = os.path.join(scratch, "landing")
    line = 'h - - [02/May/2017:{}:00:00 +0000] "GET /a HTTP/1.1" 200 1 0.1'
    _land(spark, landing, "b0", [_record(0, line.format("01"), topic="access-lines"),
                                 _record(1, line.format("01"), topic="access-lines")], MESSAGE_SCHEMA)
    _land(spark, landing, "b1", [_record(2, line.format("05"), topic="access-lines")], MESSAGE_SCHEMA)
    # Chained stateful steps test lateness against the previous batch's watermark: this line still counts...
    _land(spark, landing, "b2", [_record(3, line.format("00"), topic="access-lines")], MESSAGE_SCHEMA)
    # ...and one more batch later the same lateness is dropped.
    _land(spark, landing, "b3", [_record(4, line.format("00"), topic="access-lines")], MESSAGE_SCHEMA)
    stream = T.hourly_page_views(_messages(spark, landing), lateness="2 hours")
    run_to_end(stream, f"{scratch}/ckpt", "append", foreach_batch=jobs.publisher(f"{scratch}/hours"))
    got = sorted((r.hour_start.hour, r.views) for r in spark.read.parquet(f"{scratch}/hours").collect())
    assert got == [(0, 1), (1, 2)]


def test_console_sink_runs_each_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "b0", [_record(0, "a b a")], MESSAGE_SCHEMA)
    counts = T.running_word_counts(_messages(spark, landing))
    query = run_to_end(counts, f"{scratch}/ckpt", "complete", sink_format="console", console_rows=10)
    progress = [p for p in query.recentProgress if p["numInputRows"]]
    assert progress and "Console" in progress[0]["sink"]["description"]


@pytest.mark.parametrize("with_marks", [False, True])
def test_dedup_messages_passes_each_record_once(spark, scratch, with_marks):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "b0", [_record(0, "a"), _record(1, "b"), _record(1, "b"), _record(0, None, partition=2)],
          MESSAGE_SCHEMA)
    _land(spark, landing, "b1", [_record(1, "b"), _record(2, "c"), _record(1, "x", partition=2)], MESSAGE_SCHEMA)
    out = f"{scratch}/records"
    marks = f"{scratch}/marks" if with_marks else None
    jobs.run_dedup_messages(_messages(spark, landing), out, f"{scratch}/ckpt", marks)
    got = sorted((r.partition, r.offset, r.value) for r in spark.read.schema(MESSAGE_SCHEMA).parquet(out).collect())
    assert got == [(0, 0, "a"), (0, 1, "b"), (0, 2, "c"), (2, 0, None), (2, 1, "x")]


def test_failed_request_deltas_sum_to_running_counts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    ok = 'h - - [02/May/2017:01:00:00 +0000] "GET /a HTTP/1.1" 200 1 0.1'
    bad = 'h - - [02/May/2017:01:00:00 +0000] "GET /b?r=1 HTTP/1.1" 404 1 0.1'
    _land(spark, landing, "b0", [_record(0, bad, "access-lines"), _record(1, ok, "access-lines"),
                                 _record(2, bad, "access-lines")], MESSAGE_SCHEMA)
    # Offset 2 is delivered again next to new records.
    _land(spark, landing, "b1", [_record(2, bad, "access-lines"), _record(3, bad, "access-lines"),
                                 _record(4, None, "access-lines")], MESSAGE_SCHEMA)
    deltas, marks = f"{scratch}/deltas", f"{scratch}/marks"
    jobs.run_failed_requests_deltas(_messages(spark, landing), deltas, marks, f"{scratch}/ckpt")
    totals = {r.url: r.hits for r in jobs.access_delta_totals(spark, "failed_requests", deltas).collect()}
    assert totals == {"/b": 3}
    assert complete_batches(spark, deltas) == [0, 1]
