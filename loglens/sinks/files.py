"""File sinks: text report folders, XML exports and day-partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_text_report(lines: DataFrame, folder: str) -> None:
    """Write a one-column ``line`` DataFrame as text part files; fail if the folder exists.

    Rows keep their order across part files when ``lines`` is sorted, since
    part files are numbered by partition.
    """
    lines.select(F.col("line").cast("string")).write.mode("errorifexists").text(folder)


def write_xml(df: DataFrame, folder: str, row_tag: str, root_tag: str | None = None) -> None:
    """UTF-8 XML files with one ``row_tag`` element per row and a child element per column.

    Text is entity-escaped by the writer; NULL values are left out.
    """
    writer = df.write.mode("errorifexists").option("rowTag", row_tag).option("encoding", "UTF-8")
    if root_tag:
        writer = writer.option("rootTag", root_tag)
    writer.xml(folder)


def read_xml_as_text(spark: SparkSession, folder: str, row_tag: str, columns: list[str]) -> DataFrame:
    """Read XML records back with every value as text, keeping surrounding white space."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (
        spark.read.option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .schema(schema)
        .xml(folder)
    )


def write_day_partitioned(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Parquet table partitioned by ``day``; NULL days go to the default-partition folder.

    A ``rebalance`` on day clusters each day into few tasks (few files per
    day), and adaptive execution splits a day too large for one task and
    merges small ones, so a busy day does not become one huge task.
    """
    df.hint("rebalance", "day").write.mode(mode).partitionBy("day").parquet(folder)
