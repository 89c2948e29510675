"""Message operators over small records made up for the test."""

import datetime as dt

from loglens.operators.messages import late_messages, merge_word_counts, word_counts
from loglens.sources.snapshots import newest_snapshot_rows

SCHEMA = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def _t(sec):
    return dt.datetime(2017, 5, 1) + dt.timedelta(seconds=sec)


def test_merge_example(spark):
    saved = spark.createDataFrame([("a", 5), ("z", 1)], "word STRING, n BIGINT")
    batch = spark.createDataFrame([(None, "a a b", "t", 0, 1, _t(0)), (None, None, "t", 0, 2, _t(1))], SCHEMA)
    got = {r.word: r.n for r in merge_word_counts(saved, word_counts(batch)).collect()}
    assert got == {"a": 7, "b": 1, "z": 1}


def test_word_count_rules(spark):
    batch = spark.createDataFrame(
        [(None, "", "t", 0, 1, _t(0)), (None, "  ", "t", 0, 2, _t(0)), (None, "Live live\tx ", "t", 0, 3, _t(0))], SCHEMA)
    assert {r.word: r.n for r in word_counts(batch).collect()} == {"": 1, "Live": 1, "live\tx": 1}


def test_late_messages_brute_force(spark):
    stamps = [0, 10, 5, 20, 19, 30, 1, 40]
    rows = [(None, "v", "t", p, o, _t(s)) for p in (0, 1) for o, s in enumerate(stamps)]
    rows.append(rows[2])  # a repeated delivery
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.partition, r.offset): r.lag_seconds for r in late_messages(df, block=3).collect()}
    expected = {}
    for p in (0, 1):
        for o, s in enumerate(stamps):
            ahead = max(stamps[:o], default=None)
            if ahead is not None and s < ahead:
                expected[(p, o)] = ahead - s
    assert got == expected


def test_newest_snapshot(spark):
    rows = [(1, "a", 1), (2, "a", 3), (2, "b", 1), (2, "b", 1), (1, "c", 9)]
    df = spark.createDataFrame(rows, "batch_id BIGINT, word STRING, n BIGINT")
    assert {r.word: r.n for r in newest_snapshot_rows(df).collect()} == {"a": 3, "b": 1}
    empty = spark.createDataFrame([], "batch_id BIGINT, word STRING, n BIGINT")
    assert newest_snapshot_rows(empty).count() == 0


def test_merge_inner_keeps_known_words_only(spark):
    saved = spark.createDataFrame([("a", 5), ("z", 1)], "word STRING, n BIGINT")
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "word STRING, n BIGINT")
    assert {r.word: r.n for r in merge_word_counts(saved, batch, how="inner").collect()} == {"a": 7}
