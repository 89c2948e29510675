"""Ranges of seen record numbers against plain sets, with blocks far smaller than the ranges."""

import random

import pytest

from loglens.operators.ranges import seen_with, unseen_records

SERIES = ["topic", "partition"]


def _records(spark, numbers):
    return spark.createDataFrame([("t", p, n, f"v{n}") for p, n in numbers], "topic STRING, partition INT, offset BIGINT, value STRING")


@pytest.mark.parametrize("block", [3, 100])
def test_ranges_remember_what_was_seen(spark, block):
    draw = random.Random(block)
    known, seen = set(), spark.createDataFrame([], "topic STRING, partition INT, from_offset BIGINT, to_offset BIGINT")
    for low in (40, 0, 20, 0):
        batch = [(draw.randrange(2), low + draw.randrange(30)) for _ in range(30)]
        records = _records(spark, batch)
        new = [(r.partition, r.offset) for r in unseen_records(records, seen, SERIES, "offset", block).collect()]
        assert len(new) == len(set(new)) and set(new) == set(batch) - known
        known |= set(batch)
        ranges = seen_with(seen, records, SERIES, "offset", block).collect()
        assert {(r.partition, n) for r in ranges for n in range(r.from_offset, r.to_offset + 1)} == known
        gaps = sum((p, n - 1) not in known for p, n in known)
        assert len(ranges) == gaps
        seen = spark.createDataFrame(ranges, "topic STRING, partition INT, from_offset BIGINT, to_offset BIGINT")


def test_no_window_sorts_a_whole_series_of_records(spark):
    records = _records(spark, [(0, 1), (0, 2)])
    seen = spark.createDataFrame([("t", 0, 5, 9)], "topic STRING, partition INT, from_offset BIGINT, to_offset BIGINT")
    for result in (unseen_records(records, seen, SERIES, "offset"), seen_with(seen, records, SERIES, "offset")):
        windows = [line for line in result._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Window [" in line]
        # Those over a whole series take one row a block or range, made by an aggregate below them.
        assert windows and any("_block" in w for w in windows)
