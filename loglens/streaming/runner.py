"""Starting stream queries and reading their published output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.sinks.snapshots import publish_batch
from loglens.sources.snapshots import complete_batches

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (word vocabularies, seen record ids) in RocksDB rather than the JVM heap.

    Applied only when no provider is configured; a checkpoint keeps the
    provider it was created with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start(stream: DataFrame, checkpoint: str, output_mode: str,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          sink_format: str | None = None, path: str | None = None, partition_by: list[str] | None = None,
          available_now: bool = True, processing_time: str | None = None,
          console_rows: int = 10) -> StreamingQuery:
    """Start a query with its state and progress in ``checkpoint``.

    ``available_now`` processes what has arrived and stops (a scheduled
    run); otherwise ``processing_time`` sets the micro-batch interval.
    ``sink_format="console"`` prints ``console_rows`` rows of every batch.
    """
    prefer_rocksdb_state(stream.sparkSession)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif sink_format:
        writer = writer.format(sink_format)
        if sink_format == "console":
            writer = writer.option("numRows", str(console_rows)).option("truncate", "false")
        if path:
            writer = writer.option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(stream: DataFrame, checkpoint: str, output_mode: str, **kwargs) -> StreamingQuery:
    """Process everything that has arrived, then stop."""
    query = start(stream, checkpoint, output_mode, available_now=True, **kwargs)
    query.awaitTermination()
    return query


def publisher(folder: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's rows as that batch's version under ``folder``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, folder, batch_id)

    return publish


def read_versions(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Every batch version under ``folder`` whose write finished, with its ``batch_id``."""
    ids = complete_batches(spark, folder)
    if not ids:
        return spark.createDataFrame([], schema + ", batch_id BIGINT")
    return spark.read.schema(schema + ", batch_id BIGINT").parquet(folder).where(F.col("batch_id").isin(ids))


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Compact an update-mode change log: per key, the values of its newest batch."""
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
