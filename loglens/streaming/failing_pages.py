"""Alerts while access lines arrive: when a page starts to fail time after time, and when it works again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.tokens import token_count
from loglens.operators import parse
from loglens.operators.reports import SUCCESS_STATUS
from loglens.sinks.snapshots import publish_batch
from loglens.sources.snapshots import newest_version
from loglens.streaming.jobs import new_records_step
from loglens.streaming.runner import read_versions, run_to_end
from loglens.streaming.transforms import ACCESS_TOPIC, of_topic

MINUTE_MICROS = 60_000_000
OPEN_RUNS = "url STRING, failed BIGINT, alerted_at TIMESTAMP"
ENDED_RUNS = "url STRING, run BIGINT, failed BIGINT, alerted_at TIMESTAMP, recovered_at TIMESTAMP"


def _requests(records: DataFrame) -> DataFrame:
    """``url, ok`` of each readable access line, with its place in the order of its batch."""
    place = ["timestamp", "partition", "offset"]
    kept = records.where(F.col("value").isNotNull() & (token_count("value") >= F.lit(parse.MIN_ACCESS_TOKENS)))
    fields = parse.access_fields(F.col("_tokens"), "UTC")
    return parse.with_tokens(kept, place, parse.ACCESS_FIELDS_READ).select(
        *place, fields["url"].alias("url"), (fields["status"] == F.lit(SUCCESS_STATUS)).alias("_ok"))


def _minute_runs(requests: DataFrame, failures: int) -> DataFrame:
    """Runs of failures within each minute of a page, each with the success that ended it.

    ``_first`` holds the times of a run's first ``failures`` requests.  Runs
    that began and ended within the minute without reaching that number can't
    matter any more and are dropped here.
    """
    place = ["timestamp", "partition", "offset"]
    minutes = requests.withColumn("_minute", F.floor(F.unix_micros("timestamp") / F.lit(MINUTE_MICROS)))
    before = Window.partitionBy("url", "_minute").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    runs = minutes.withColumn("_part", F.coalesce(F.sum(F.col("_ok").cast("bigint")).over(before), F.lit(0)))
    place_in_run = F.row_number().over(Window.partitionBy("url", "_minute", "_part").orderBy(*place))
    early = ~F.col("_ok") & (F.col("_place") <= F.lit(failures))
    found = runs.withColumn("_place", place_in_run).groupBy("url", "_minute", "_part").agg(
        F.count_if(~F.col("_ok")).alias("failed"), F.max(F.when(F.col("_ok"), F.col("timestamp"))).alias("recovered_at"),
        F.sort_array(F.collect_list(F.when(early, F.col("timestamp")))).alias("_first"))
    return found.where((F.col("_part") == 0) | F.col("recovered_at").isNull() | (F.col("failed") >= F.lit(failures)))


def failure_runs(records: DataFrame, open_runs: DataFrame, failures: int) -> DataFrame:
    """Runs of failures per page after one batch: ``url, run, failed, alerted_at, recovered_at, known``.

    ``open_runs`` are those that earlier batches left open; ``known`` marks a
    run whose alert they gave.  A page may take a large share of the requests,
    so runs are found minute by minute and only then joined per page.
    """
    earlier = open_runs.select(
        "url", F.lit(None).cast("bigint").alias("_minute"), F.lit(0).cast("bigint").alias("_part"), "failed",
        F.lit(None).cast("timestamp").alias("recovered_at"), F.array().cast("array<timestamp>").alias("_first"),
        F.col("alerted_at").alias("_alerted"))
    parts = _minute_runs(_requests(records), failures).withColumn("_alerted", F.lit(None).cast("timestamp")).unionByName(earlier)

    in_order = [F.col("_minute").asc_nulls_first(), F.col("_part")]
    before = Window.partitionBy("url").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, -1)
    joined = parts.withColumn("run", F.coalesce(F.count("recovered_at").over(before), F.lit(0)))
    before_in_run = Window.partitionBy("url", "run").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, -1)
    missing = F.lit(failures) - F.coalesce(F.sum("failed").over(before_in_run), F.lit(0))
    reached = F.when((missing > 0) & (missing <= F.size("_first")), F.get("_first", (missing - 1).cast("int")))
    return joined.withColumn("_reached", reached).groupBy("url", "run").agg(
        F.sum("failed").alias("failed"), F.coalesce(F.max("_alerted"), F.max("_reached")).alias("alerted_at"),
        F.max("recovered_at").alias("recovered_at"), F.max("_alerted").isNotNull().alias("known"),
    ).where(F.col("failed") > 0)


def failing_pages_step(out: str, failures: int):
    """foreachBatch step publishing ``alerts``, ``recoveries`` and the ``open`` runs under ``out``.

    What is carried over is one row per page that fails at the moment.
    Everything comes from the batch and from versions of earlier batches, so a
    batch that runs again publishes the same.
    """
    def step(records: DataFrame, batch_id: int) -> None:
        runs = failure_runs(records, newest_version(records.sparkSession, f"{out}/open", OPEN_RUNS, batch_id), failures).persist()
        try:
            alerted, ended = F.col("alerted_at").isNotNull(), F.col("recovered_at").isNotNull()
            publish_batch(runs.where(alerted & ~F.col("known")).select("url", "alerted_at"), f"{out}/alerts", batch_id)
            publish_batch(runs.where(alerted & ended).drop("known"), f"{out}/recoveries", batch_id)
            publish_batch(runs.where(~ended).select("url", "failed", "alerted_at"), f"{out}/open", batch_id)
        finally:
            runs.unpersist()

    return new_records_step(f"{out}/seen", step)


def run_failing_pages(messages: DataFrame, out: str, failures: int = 3, topic: str = ACCESS_TOPIC):
    """Watch the topic for pages that fail ``failures`` times in a row; a later run continues from ``<out>/checkpoint``."""
    return run_to_end(of_topic(messages, topic), f"{out}/checkpoint", "append", foreach_batch=failing_pages_step(out, failures))


def incidents(spark: SparkSession, out: str) -> DataFrame:
    """All incidents so far: ``url, incident, failed, alerted_at, recovered_at``, numbered within each page."""
    ended = read_versions(spark, f"{out}/recoveries", ENDED_RUNS)
    going_on = newest_version(spark, f"{out}/open", OPEN_RUNS).where(F.col("alerted_at").isNotNull()).select(
        "url", F.lit(0).cast("bigint").alias("run"), "failed", "alerted_at", F.lit(None).cast("timestamp").alias("recovered_at"),
        F.lit(None).cast("bigint").alias("batch_id"))
    in_order = Window.partitionBy("url").orderBy(F.col("batch_id").asc_nulls_last(), "run")
    return ended.unionByName(going_on).select(
        "url", F.row_number().over(in_order).cast("bigint").alias("incident"), "failed", "alerted_at", "recovered_at")
