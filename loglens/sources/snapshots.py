"""Reading what stream batches published: one folder for each batch, named by its id."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])
_BATCH_DIR = re.compile(r"batch_id=(\d+)$")


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids under ``folder``, finished or not, ascending; one listing."""
    path, fs = _fs(spark, folder)
    if not fs.exists(path):
        return []
    found = [_BATCH_DIR.search(status.getPath().getName()) for status in fs.listStatus(path)]
    return sorted(int(m.group(1)) for m in found if m)


def _is_complete(spark: SparkSession, folder: str, batch_id: int) -> bool:
    path, fs = _fs(spark, f"{folder.rstrip('/')}/batch_id={batch_id}/_SUCCESS")
    return bool(fs.exists(path))


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids under ``folder`` whose write finished (``_SUCCESS`` present), ascending."""
    return [i for i in _batch_ids(spark, folder) if _is_complete(spark, folder, i)]


def newest_version(spark: SparkSession, folder: str, schema: str | StructType, before_batch: int | None = None) -> DataFrame:
    """The newest complete version (older than ``before_batch`` if given); empty if none.

    Versions are checked from the newest backwards, so the work doesn't grow
    with the number of past batches beyond one folder listing.
    """
    earlier = (i for i in reversed(_batch_ids(spark, folder)) if before_batch is None or i < before_batch)
    newest = next((i for i in earlier if _is_complete(spark, folder, i)), None)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/batch_id={newest}")


#: A version in so many covers the ones before it, so readers open few of them.
MERGE_EVERY = 8


def covered_batches(batch_id: int) -> int:
    """How many batches, up to its own, a version holds: the largest power of :data:`MERGE_EVERY` that divides its number."""
    covered, number = 1, batch_id + 1
    while number % MERGE_EVERY == 0:
        covered, number = covered * MERGE_EVERY, number // MERGE_EVERY
    return covered


def covering_versions(last: int, count: int | None = None) -> list[int]:
    """The fewest versions that together hold the last ``count`` batches up to ``last`` (all by default)."""
    first, versions = (0 if count is None else last - count + 1), []
    while last >= first:
        versions.append(last)
        last -= covered_batches(last)
    return versions


def added_counts(spark: SparkSession, folder: str, versions: list[int], schema: str | StructType, value: str) -> DataFrame:
    """The counts of several versions, added up by their other columns; empty without versions."""
    if not versions:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*(f"{folder.rstrip('/')}/batch_id={i}" for i in versions))
    return rows.groupBy(*(c for c in rows.columns if c != value)).agg(F.sum(value).alias(value))


def current_counts(spark: SparkSession, folder: str, schema: str | StructType, value: str, before_batch: int | None = None) -> DataFrame:
    """Totals after the newest complete batch (older than ``before_batch`` if given), as :func:`publish_counts` left them."""
    earlier = (i for i in reversed(_batch_ids(spark, folder)) if before_batch is None or i < before_batch)
    newest = next((i for i in earlier if _is_complete(spark, folder, i)), None)
    return added_counts(spark, folder, [] if newest is None else covering_versions(newest), schema, value)


def load_snapshot(spark: SparkSession, folder: str, before_batch: int | None = None) -> DataFrame:
    """The word counts after the newest complete batch (older than ``before_batch`` if given) as ``word, n``; empty if none."""
    return current_counts(spark, folder, COUNT_SCHEMA, "n", before_batch)


def newest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """From a table of ``batch_id, word, n`` rows, the words of the largest batch id; repeated rows count once.

    The largest id is one aggregate row, broadcast into the filter join.
    """
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    latest = snapshots.join(F.broadcast(newest), "batch_id")
    return latest.groupBy("word").agg(F.max("n").alias("n"))
