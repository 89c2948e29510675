"""Streaming DataFrame transformations shared by the stream jobs.

Each takes a streaming DataFrame of topic records and returns the
streaming result; the same parse and count functions serve batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import local_hour_start
from loglens.functions.tokens import token_array, token_at, token_count
from loglens.operators import parse, reports
from loglens.operators.messages import distinct_records, message_words

ACCESS_TOPIC = "access-lines"
NOTES_TOPIC = "device-notes"


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def running_word_counts(messages: DataFrame, topic: str = NOTES_TOPIC) -> DataFrame:
    """Count per word over every record of ``topic`` (repeated deliveries included); keys never expire."""
    return message_words(of_topic(messages, topic)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def token_total(messages: DataFrame, topic: str = NOTES_TOPIC) -> DataFrame:
    """One row: tokens over every record of ``topic``; a NULL value counts 0."""
    counts = F.coalesce(token_count("value"), F.lit(0)).cast("bigint")
    return of_topic(messages, topic).agg(F.coalesce(F.sum(counts), F.lit(0).cast("bigint")).alias("tokens"))


def window_counts(messages: DataFrame, topic: str = ACCESS_TOPIC, length: str = "30 seconds",
                  lateness: str | None = None) -> DataFrame:
    """Records per tumbling window of the record timestamp, windows aligned to the epoch.

    Without ``lateness`` every record counts however late it is, and a
    window's count is updated whenever a record for it arrives (state holds
    one row per window).  With ``lateness`` a watermark lets the job emit
    each window once, after it can no longer change, and drop records
    later than that.
    """
    rows = of_topic(messages, topic)
    if lateness:
        rows = rows.withWatermark("timestamp", lateness)
    grouped = rows.groupBy(F.window("timestamp", length).alias("w")).agg(F.count(F.lit(1)).alias("records"))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")


def access_lines(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Records of the access-line topic with a value, as a line table (``value``).

    ``dedup`` drops repeated deliveries of a (topic, partition, offset) with
    streaming state that remembers every record id.  A Kafka subscription
    never yields an offset twice (the checkpoint tracks offsets exactly), so
    there ``dedup=False`` keeps the state to the aggregation alone; sources
    that can repeat records, such as re-landed files, need it.
    """
    rows = of_topic(messages, ACCESS_TOPIC)
    if dedup:
        rows = distinct_records(rows)
    return rows.where(F.col("value").isNotNull()).select("value")


def failed_url_counts(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Running failed-request count per URL over access lines on the topic."""
    return reports.failed_requests(parse.parse_access_log(access_lines(messages, dedup)))


def ip_counts(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Running request count per client IP over access lines with at least 10 tokens."""
    lines = access_lines(messages, dedup).where(token_count("value") >= F.lit(parse.MIN_ACCESS_TOKENS))
    ips = lines.select(token_at(token_array("value"), 0).alias("ip"))
    return ips.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))


def hourly_page_views(messages: DataFrame, lateness: str | None = None, dedup: bool = True) -> DataFrame:
    """Successful views per UTC hour of the request time in the line, and URL.

    Without ``lateness`` every line counts however late it arrives, and the
    state keeps one row per (hour, url) ever seen.  With ``lateness`` a
    watermark on the request time closes hours that much after the newest
    request seen, emits them once (append mode) and frees their state;
    lines later than that are dropped (after the de-duplication step,
    lateness is judged against the previous micro-batch's watermark).
    """
    parsed = parse.parse_access_log(access_lines(messages, dedup))
    ok = reports.successful(parsed).where(F.col("ts").isNotNull())
    if lateness:
        hours = ok.withWatermark("ts", lateness).groupBy(F.window("ts", "1 hour").alias("w"), "url")
        counted = hours.agg(F.count(F.lit(1)).alias("views"))
        return counted.select(F.col("w.start").alias("hour_start"), "url", "views")
    return ok.groupBy(local_hour_start("ts").alias("hour_start"), "url").agg(F.count(F.lit(1)).alias("views"))


def batch_offsets(batch: DataFrame, batch_id: int) -> DataFrame:
    """Per (topic, partition) of one micro-batch: first and last offset and the record count."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"),
        F.max("offset").alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
    ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
