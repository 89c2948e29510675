"""Batch jobs over topic records and published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import messages
from loglens.sources.snapshots import newest_snapshot_rows
from loglens.sources.tables import log_messages, read_table

NOTES_TOPIC = "device-notes"


def load_count_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest published word counts, or an empty result if none were saved."""
    return newest_snapshot_rows(read_table(spark, tables_dir, "count_snapshots").select("batch_id", "word", "n"))


def merge_word_counts(spark: SparkSession, tables_dir: str, start: str = "2017-05-31 00:00:00+00:00",
                      end: str = "2017-06-01 00:00:00+00:00", topic: str = NOTES_TOPIC) -> DataFrame:
    """Add the word counts of the topic's records in [start, end) to the newest saved counts."""
    saved = load_count_snapshot(spark, tables_dir)
    batch = messages.distinct_records(messages.in_time_range(log_messages(spark, tables_dir), start, end))
    return messages.merge_word_counts(saved, messages.word_counts(batch, topic))


def late_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose timestamp is behind an earlier offset of their partition, with the lag in whole seconds."""
    return messages.late_messages(log_messages(spark, tables_dir))
