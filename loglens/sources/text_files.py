"""Plain-text log files as line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str, path_glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Every line of every file under ``path`` as ``log_file, value``.

    ``log_file`` comes from the file metadata column, so reports can be
    grouped or filtered by file without a second scan.  ``path_glob`` keeps
    only file names matching a glob (``*.log``); the filter is applied while
    listing, before any file is opened.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    lines = reader.text(path)
    return lines.select(F.col("_metadata.file_path").alias("log_file"), F.col("value"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (HDFS, object store or local)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
