"""Catalog tables: save job output as named tables and list what a database holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_as_table(df: DataFrame, database: str, table: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, database_location: str | None = None) -> None:
    """Store ``df`` as ``database.table`` in the session catalog (Hive metastore when enabled).

    ``database_location`` places a newly created database's tables in a
    given folder instead of the warehouse.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"`{database}`.`{table}`")


def catalog_tables(spark: SparkSession, database: str) -> DataFrame:
    """``SHOW TABLES`` of one database: ``namespace, tableName, isTemporary``.

    Listing a named database keeps session temporary views of other jobs
    out of the answer.
    """
    return spark.sql(f"SHOW TABLES IN `{database}`").where("NOT isTemporary")


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, rows`` of every table in a database, to check what a run has saved."""
    counts = [
        spark.table(f"`{database}`.`{t.tableName}`").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t.tableName.lower()).alias("table_name"), "rows")
        for t in catalog_tables(spark, database).collect()
    ]
    return reduce(DataFrame.unionAll, counts) if counts else spark.createDataFrame([], "table_name STRING, rows BIGINT")
