"""Topic jobs that continue at a consumer group's committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.messages import distinct_records, word_counts
from loglens.session import new_work_dir
from loglens.sources.tables import read_table
from loglens.streaming.transforms import ACCESS_TOPIC, of_topic


def process_from_commits(messages: DataFrame, commits: DataFrame, topic: str, group_id: str, out: str) -> DataFrame:
    """Count the words of the records a group has not processed, then commit its new positions.

    Writes ``<out>/words``, ``<out>/positions`` and, once those are complete,
    ``<out>/commits``: ``commits`` with the group's new positions, ready for
    the next run.  Returns ``partition, from_offset, records, next_offset``.
    A group without a commit starts after the partition's last record.  A
    record delivered twice counts once.
    """
    spark = messages.sparkSession
    records = distinct_records(of_topic(messages, topic).select("topic", "partition", "offset", "value"))
    own = (F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id))
    committed = commits.where(own).select("partition", F.col("next_offset").alias("committed"))
    ends = of_topic(messages, topic).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    # One row per partition of the topic.
    starts = ends.join(committed, "partition", "left").select("partition", "end", F.coalesce("committed", "end").alias("from_offset"))

    waiting = records.join(starts, "partition").where(F.col("offset") >= F.col("from_offset"))
    word_counts(waiting).write.parquet(f"{out}/words")
    found = waiting.groupBy("partition").agg(F.count(F.lit(1)).alias("records"))
    starts.join(found, "partition", "left").select(
        "partition", "from_offset", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.greatest("end", "from_offset").alias("next_offset")).write.parquet(f"{out}/positions")
    positions = spark.read.parquet(f"{out}/positions")

    moved = positions.select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset")
    others = commits.join(moved, ["group_id", "topic", "partition"], "left_anti")
    others.select(*moved.columns).unionByName(moved).write.parquet(f"{out}/commits")
    return positions


def topic_resume_from_commits(spark: SparkSession, tables_dir: str, topic: str = ACCESS_TOPIC,
                              group_id: str = "word-counter") -> DataFrame:
    """Process what waits for a consumer group in ``landed_messages``, starting at its ``committed_offsets``."""
    return process_from_commits(read_table(spark, tables_dir, "landed_messages"), read_table(spark, tables_dir, "committed_offsets"),
                                topic, group_id, new_work_dir(spark, "resumed-topic"))
