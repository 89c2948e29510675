"""Window counts that are emitted once, when they are final, with the records that came too late counted apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sinks.snapshots import publish_batch
from loglens.sources.snapshots import newest_version
from loglens.streaming.runner import read_versions, run_to_end
from loglens.streaming.transforms import ACCESS_TOPIC, of_topic

COUNTS = "window_start TIMESTAMP, records BIGINT"
NEWEST = "newest BIGINT"
MICROS = 1_000_000


def final_windows_step(out: str, lateness_seconds: int, window_seconds: int):
    """foreachBatch step publishing ``final``, ``dropped``, ``open`` and ``newest`` under ``out``.

    The limit during a batch is the newest timestamp of earlier batches less
    the lateness.  Everything a batch publishes comes from its own rows and
    from what earlier batches published, so a batch that runs again writes
    the same.  What is carried over is one row per window still open.
    """

    def ended(limit: int | None):
        end = F.unix_micros("window_start") + F.lit(window_seconds * MICROS)
        return F.lit(False) if limit is None else end <= F.lit(limit)

    def limit_at(newest: int | None) -> int | None:
        return None if newest is None else newest - lateness_seconds * MICROS

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        row = newest_version(spark, f"{out}/newest", NEWEST, batch_id).first()
        before = row["newest"] if row else None
        counts = batch.groupBy(F.window("timestamp", f"{window_seconds} seconds")["start"].alias("window_start")).agg(
            F.count(F.lit(1)).alias("records"), F.max(F.unix_micros("timestamp")).alias("newest")).persist()
        try:
            newest = max(filter(lambda x: x is not None, [before, counts.agg(F.max("newest")).first()[0]]), default=None)
            late = ended(limit_at(before))
            publish_batch(counts.where(late).select("window_start", "records"), f"{out}/dropped", batch_id)
            carried = newest_version(spark, f"{out}/open", COUNTS, batch_id)
            windows = carried.unionByName(counts.where(~late).select("window_start", "records")).groupBy("window_start").agg(
                F.sum("records").alias("records"))
            done = ended(limit_at(newest))
            publish_batch(windows.where(done), f"{out}/final", batch_id)
            publish_batch(windows.where(~done), f"{out}/open", batch_id)
            publish_batch(spark.createDataFrame([(newest,)], NEWEST), f"{out}/newest", batch_id)
        finally:
            counts.unpersist()

    return step


def run_final_window_counts(messages: DataFrame, out: str, topic: str = ACCESS_TOPIC, lateness_seconds: int = 3600,
                            window_seconds: int = 30):
    """Count the topic's records per window; progress is kept in ``<out>/checkpoint``, where a later run continues."""
    return run_to_end(of_topic(messages, topic), f"{out}/checkpoint", "append",
                      foreach_batch=final_windows_step(out, lateness_seconds, window_seconds))


def final_and_dropped_windows(spark: SparkSession, out: str, window_seconds: int = 30) -> DataFrame:
    """Both outputs of the job: ``output, window_start, window_end, records``."""
    outputs = [read_versions(spark, f"{out}/{name}", COUNTS).select(F.lit(name).alias("output"), "window_start", "records")
               for name in ("final", "dropped")]
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_seconds * MICROS))
    return outputs[0].unionByName(outputs[1]).groupBy("output", "window_start", end.alias("window_end")).agg(
        F.sum("records").alias("records"))
