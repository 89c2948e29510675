"""Parquet tables of a folder, one file or directory per table name.

The input folder holds ``<name>.parquet`` for each table: ``access_log``
(raw log lines with their file and line number), ``log_messages``
(records of a message topic), ``ip_statistic``, ``count_snapshots``,
``device_terms`` and ``report_jobs``.  Reading through here keeps the scan
lazy, so Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines: ``log_file STRING, line_no BIGINT, value STRING``."""
    return read_table(spark, tables_dir, "access_log").select("log_file", "line_no", "value")


def log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records: ``key, value, topic, partition, offset, timestamp``."""
    return read_table(spark, tables_dir, "log_messages").select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
