"""Streaming sources: message topics (Kafka), sockets, and files landing in a folder.

All message sources yield the same columns, so the stream jobs do not care
where records come from: ``key STRING, value STRING, topic STRING,
partition INT, offset BIGINT, timestamp TIMESTAMP``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

MESSAGE_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

LINE_SCHEMA = StructType([
    StructField("log_file", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest", group_id: str | None = None) -> dict[str, str]:
    """Options of a Kafka subscription: one topic, from the checkpointed offsets or else ``starting_offsets``."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    return options


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) to the message columns, as text."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                   group_id: str | None = None) -> DataFrame:
    """Records of a Kafka topic as a stream (needs the spark-sql-kafka package on the classpath).

    On restart the query resumes from the offsets in its checkpoint;
    ``starting_offsets`` applies only to a new checkpoint.
    """
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(bootstrap_servers, topic, starting_offsets, group_id).items():
        reader = reader.option(k, v)
    return decode_kafka_records(reader.load())


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as ``value STRING`` (not replayable: for monitoring, not for exact counts)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def landed_files(spark: SparkSession, folder: str, schema: StructType, name_glob: str | None = None,
                 max_files_per_trigger: int | None = None, file_format: str = "parquet") -> DataFrame:
    """Files arriving in ``folder`` as a stream; processed files are tracked in the query's checkpoint.

    ``name_glob`` keeps only matching file names; ``max_files_per_trigger``
    caps a micro-batch.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
