"""Stream jobs over tables of one and of several files, and records that arrive out of offset order."""

import pytest

from loglens.sources.streams import MESSAGE_SCHEMA, landed_files
from loglens.streaming import jobs

JOBS = ["stream_running_word_count", "topic_running_word_count_job", "socket_batch_word_count", "stream_token_total",
        "stream_window_count", "stream_dedup_messages", "stream_failed_requests", "stream_ip_hits",
        "stream_hourly_page_views", "access_log_incremental_ingest"]


@pytest.fixture(scope="module")
def folder_tables(spark, small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("folder-tables"))
    for name in ("log_messages", "access_log"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_folder_table_gives_the_same_rows(spark, small_tables, folder_tables, job):
    one, many = (sorted(map(str, getattr(jobs, job)(spark, tables).collect())) for tables in (small_tables, folder_tables))
    assert one and one == many


def test_offset_ranges_spanning_batches(spark, tmp_path):
    """High offsets land first, then lower ones, then repeats of both after a restart: every record counts once."""
    landing, work = str(tmp_path / "landing"), str(tmp_path)

    def land(offsets):
        rows = [(None, f"w{o}", "device-notes", 0, o, None) for o in offsets]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_topic_word_count_job(landed_files(spark, landing, MESSAGE_SCHEMA), f"{work}/checkpoint", f"{work}/words",
                                      f"{work}/offsets", marks=f"{work}/seen")

    land([10, 11, 12])
    land([0, 1, 2, 11])
    land([3, 1, 12, 13, 13])
    counts = {r.word: r.n for r in jobs.load_snapshot(spark, f"{work}/words").collect()}
    assert counts == {f"w{o}": 1 for o in (0, 1, 2, 3, 10, 11, 12, 13)}
    seen = jobs._seen_ranges(spark, f"{work}/seen", 99).orderBy("from_offset")
    assert [(r.from_offset, r.to_offset) for r in seen.collect()] == [(0, 3), (10, 13)]
