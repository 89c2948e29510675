"""Batch operators over topic records: word counts, merges and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.tokens import token_array

# Records with offsets in one block are scanned together when running maxima are computed.
OFFSET_BLOCK = 100_000


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): repeated deliveries are identical, any copy will do."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def message_words(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per token of each record's value; NULL values give none, an empty value one empty word."""
    rows = messages if topic is None else messages.where(F.col("topic") == F.lit(topic))
    return rows.where(F.col("value").isNotNull()).select(F.explode(token_array("value")).alias("word"))


def word_counts(messages: DataFrame, topic: str | None = None) -> DataFrame:
    return message_words(messages, topic).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def merge_word_counts(saved: DataFrame, batch_counts: DataFrame, how: str = "full") -> DataFrame:
    """Saved counts plus one batch's counts.

    ``how="full"`` keeps words found on either side; ``"inner"`` updates only
    words already saved and seen again.  Both sides are already one row per
    word, so the join shuffles each vocabulary once.
    """
    if how not in ("full", "inner", "left"):
        raise ValueError("how must be 'full', 'inner' or 'left'")
    s = saved.select("word", F.col("n").alias("_saved"))
    b = batch_counts.select("word", F.col("n").alias("_batch"))
    zero = F.lit(0).cast("bigint")
    return s.join(b, "word", how).select(
        "word", (F.coalesce("_saved", zero) + F.coalesce("_batch", zero)).alias("n")
    )


def late_messages(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is behind the largest timestamp of an earlier offset of their partition.

    ``ahead`` is a running maximum in offset order.  To keep a topic
    partition's history out of a single task, offsets are cut into blocks:
    each block's maximum is one aggregate row, a running maximum over the
    (few) block rows gives what precedes each block, and the running
    maximum inside a block is a window over that block only.
    """
    records = distinct_records(messages).select("topic", "partition", "offset", "timestamp")
    blocked = records.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    block_max = blocked.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    before_block = block_max.select(
        "topic", "partition", "_block",
        F.max("_bmax").over(
            Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_prior"),
    )
    inside = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_inside = blocked.withColumn("_inside", F.max("timestamp").over(inside))
    joined = with_inside.join(before_block, ["topic", "partition", "_block"], "left")
    ahead = F.greatest(F.col("_inside"), F.col("_prior"))
    late = joined.withColumn("_ahead", ahead).where(F.col("timestamp") < F.col("_ahead"))
    lag = F.floor((F.unix_micros(F.col("_ahead")) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000))
    return late.select("topic", "partition", "offset", "timestamp", lag.cast("bigint").alias("lag_seconds"))


def in_time_range(messages: DataFrame, start: str, end: str) -> DataFrame:
    """Records with ``start <= timestamp < end`` (ISO instants, UTC when no offset is given)."""
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.lit(end))
    return messages.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
