"""Ingest of raw text log files into typed requests that keep their file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.tokens import token_count
from loglens.operators import parse
from loglens.session import new_work_dir
from loglens.sinks.files import write_day_partitioned

TYPED_COLUMNS = ["source", "line_no", *parse.PARSED_COLUMNS[2:]]


def number_lines(files: DataFrame) -> DataFrame:
    """``source, line_no, value``: every line with its 1-based position in its file, however large the file is.

    ``files`` comes straight from the text reader, with a ``source`` column
    from the folder names.  Spark reads a large file in blocks, in parallel.
    Lines are written once with their block and their order in it; then the
    lines of the blocks before, one number per block, give each block its
    first line number.  These few numbers go to every task, so lines don't
    move for them, and no file passes through one task.
    """
    path = f"{new_work_dir(files.sparkSession, 'text-lines')}/lines"
    files.select(
        F.coalesce("source", F.lit("")).alias("source"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value",
    ).write.option("compression", "zstd").parquet(path)
    lines = files.sparkSession.read.parquet(path)
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(F.broadcast(shifts), ["file", "block"]).select("source", (F.col("place") + F.col("shift")).alias("line_no"), "value")


def ingest_text_logs(spark: SparkSession, folder: str, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write typed requests by day and the short lines of ``<folder>/source=<name>/<file>``; return the requests."""
    files = spark.read.schema("value STRING, source STRING").text(folder)
    lines = number_lines(files)
    short = token_count("value") < F.lit(parse.MIN_ACCESS_TOKENS)
    lines.where(short).write.mode("overwrite").parquet(quarantine_dir)
    typed = parse.parse_access_log(lines.withColumnRenamed("source", "log_file")).withColumnRenamed("log_file", "source")
    write_day_partitioned(typed.select(*TYPED_COLUMNS), table_dir)
    return spark.read.schema(typed.select(*TYPED_COLUMNS).schema).parquet(table_dir).select(*TYPED_COLUMNS)
