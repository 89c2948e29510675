"""Physical layout of rows: log lines by their place in a file, requests by URL host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.urls import url_host


# Lines that one task holds in memory, on average at most, while it looks for copies.
LINES_PER_PARTITION = 500_000


def line_partitions(lines: DataFrame) -> int:
    """Partitions to deal ``lines`` into: the session's number, or more for a log too long for that many tasks.

    Counts the lines, which reads no column of a Parquet log.
    """
    configured = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, -(-lines.count() // LINES_PER_PARTITION))


def by_file_line(lines: DataFrame, n: int) -> DataFrame:
    """``lines`` dealt by file and line number into ``n`` partitions, as :func:`line_partitions` gives for the log.

    Copies of a line meet in one partition, so removing or counting them needs
    no further shuffle.  It also needs no table of whole lines in the tasks that read the log,
    whose size follows the files and not the number of partitions.
    The explicit number keeps adaptive execution from merging partitions.
    """
    return lines.repartition(n, "log_file", "line_no")


def partition_by_host(parsed: DataFrame, n: int = 8) -> DataFrame:
    """Hash-partition rows into ``n`` partitions so that each URL host sits in exactly one.

    Rows without a host (relative URLs) are spread by their own identity
    rather than all landing on the NULL key's partition.  The partition
    count is explicit, so adaptive execution keeps it.
    """
    host = url_host("url")
    identity = [F.col(c) for c in ("log_file", "line_no") if c in parsed.columns] or [F.col("url")]
    spread = F.concat_ws("\u0001", *[c.cast("string") for c in identity])
    with_host = parsed.withColumn("host", host)
    key = F.when(F.col("host").isNotNull(), F.concat(F.lit("h:"), F.col("host"))).otherwise(F.concat(F.lit("r:"), spread))
    return with_host.repartition(n, key)


def host_placement(laid_out: DataFrame) -> DataFrame:
    """Per host: rows and the number of distinct partitions holding them (1 when co-located)."""
    placed = laid_out.where(F.col("host").isNotNull()).select("host", F.spark_partition_id().alias("_pid"))
    per_partition = placed.groupBy("host", "_pid").agg(F.count(F.lit(1)).alias("_rows"))
    return per_partition.groupBy("host").agg(
        F.sum("_rows").alias("rows"),
        F.count("_pid").cast("int").alias("partitions"),
    )
