"""States over time: devices in service day by day, and word counts kept as changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import local_date
from loglens.operators.prepare import canonical_hex, expiry_schedule

DEVICE_ID_LENGTH = 12


def devices_in_service(terms: DataFrame, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """Devices with a running term per UTC day: ``day, in_service, gained, lapsed``.

    Terms become spans of days, cut to the range and the day before it, and
    each device's spans are joined where they touch.  A day's number then
    follows from how many spans began and ended before it, so no device is
    written out day by day.
    """
    spark = terms.sparkSession
    epoch = dt.date(1970, 1, 1)
    first, last = (from_day - epoch).days, (to_day - epoch).days
    known = terms.where(F.col("start_ms").isNotNull()).withColumn("_device", canonical_hex("device_sn")).where(
        F.length("_device") == F.lit(DEVICE_ID_LENGTH))
    scheduled = expiry_schedule(known, "UTC", "_device")
    last_moment = F.timestamp_micros(F.unix_micros("expires_at") - 1)
    spans = scheduled.select(
        "_device", F.greatest(F.unix_date(local_date("start_ts", "UTC")), F.lit(first - 1)).alias("_from"),
        F.least(F.unix_date(local_date(last_moment, "UTC")), F.lit(last)).alias("_to"),
    ).where("_from <= _to").groupBy("_device", "_from").agg(F.max("_to").alias("_to"))

    by_start = Window.partitionBy("_device").orderBy("_from")
    reach = F.max("_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("_starts", F.when(F.col("_from") <= reach + 1, 0).otherwise(1))
    joined = apart.withColumn("_span", F.sum("_starts").over(by_start)).groupBy("_device", "_span").agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"))

    edges = joined.select(F.inline(F.array(
        F.struct(F.col("_from").alias("_day"), F.lit(1).alias("_gained"), F.lit(0).alias("_lapsed")),
        F.struct((F.col("_to") + 1).alias("_day"), F.lit(0).alias("_gained"), F.lit(1).alias("_lapsed")))))
    days = spark.range(first - 1, last + 1).select(F.col("id").cast("int").alias("_day"), F.lit(0).alias("_gained"), F.lit(0).alias("_lapsed"))
    daily = edges.where(F.col("_day") <= F.lit(last)).unionByName(days).groupBy("_day").agg(
        F.sum("_gained").alias("gained"), F.sum("_lapsed").alias("lapsed"))
    # One row per day of the range.
    so_far = F.sum(F.col("gained") - F.col("lapsed")).over(Window.orderBy("_day"))
    return daily.withColumn("in_service", so_far).where(F.col("_day") >= F.lit(first)).select(
        F.date_from_unix_date("_day").alias("day"), "in_service", "gained", "lapsed")


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Full snapshots as changes: ``batch_id, word, change, old_n, new_n``.

    A word's rows are compared with those of the snapshots next to them.  Only
    the list of batches is put in order as a whole.
    """
    counts = snapshots.groupBy("batch_id", "word").agg(F.max("n").alias("n"))
    in_order = Window.orderBy("batch_id")
    batches = snapshots.select("batch_id").distinct().select(
        "batch_id", F.lag("batch_id").over(in_order).alias("_before"), F.lead("batch_id").over(in_order).alias("_after"))
    of_word = Window.partitionBy("word").orderBy("batch_id")
    rows = counts.join(batches, "batch_id").select(
        "*", F.lag(F.struct("batch_id", "n")).over(of_word).alias("_old"), F.lead("batch_id").over(of_word).alias("_next"))

    old_n = F.when(F.col("_old.batch_id") == F.col("_before"), F.col("_old.n"))
    kept = F.struct(
        "batch_id", F.when(old_n.isNull(), "added").when(old_n != F.col("n"), "changed").alias("change"),
        old_n.alias("old_n"), F.col("n").alias("new_n"))
    gone = F.struct(
        F.col("_after").alias("batch_id"),
        F.when(F.col("_after").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_after")), "removed").alias("change"),
        F.col("n").alias("old_n"), F.lit(None).cast("bigint").alias("new_n"))
    changes = rows.select("word", F.inline(F.array(kept, gone))).where(F.col("change").isNotNull())
    return changes.select("batch_id", "word", "change", "old_n", "new_n")


def counts_as_of(changes: DataFrame, batch_id: int | None) -> DataFrame:
    """The word counts of snapshot ``batch_id``, rebuilt from the changes up to it: ``word, n``."""
    newest = changes.where(F.col("batch_id") <= F.lit(batch_id)).groupBy("word").agg(F.max_by("new_n", "batch_id").alias("n"))
    return newest.where(F.col("n").isNotNull())
