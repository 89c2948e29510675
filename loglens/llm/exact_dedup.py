"""Exact deduplication against a persistent digest index.

The index is a Parquet table of ``(text_sha256, keep_id)``, bucketed and sorted
by digest.  Each batch of new documents is reduced to distinct digests, those
already indexed are removed with a sort-merge anti-join that needs no shuffle
of the index, and the rest are appended.  Only DataFrame operations are used.

Texts are equal when they match after every run of ASCII white space is
replaced by one space.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import new_work_dir

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text with white-space runs replaced by one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " "), 256)


class DigestIndex:
    """The texts seen so far.  Opening an existing folder continues with its contents.

    ``buckets`` is fixed when the folder is first written; size it so that one
    bucket of digests fits a task.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table = spark, table
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.buckets = buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame) -> DataFrame:
        """Index the new texts of ``documents`` and decide which rows stay.

        Returns one row per input row: ``doc_id, keep_id, group_size, kept,
        text_sha256``.  Of equal texts in one batch the smallest ``doc_id``
        stays; a text indexed by an earlier batch keeps that batch's row.  Of
        rows repeated with the same ``doc_id`` one stays.  A null ``doc_id``
        stays only when no equal text has an id.  Running a batch again gives
        the same index.
        """
        copies = f"{new_work_dir(self.spark, 'digests')}/copies"
        (documents.select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
         .groupBy("doc_id", "text_sha256").agg(F.count("*").alias("copies")).write.parquet(copies))
        copies = self.spark.read.parquet(copies)
        groups = copies.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"),
                                                   F.sum("copies").alias("group_size"))
        unseen = groups.join(self.rows().hint("merge"), "text_sha256", "left_anti")
        (unseen.select("text_sha256", F.col("first_id").alias("keep_id"))
         .repartition(self.buckets, "text_sha256").write.insertInto(self.table))
        decided = groups.join(self.rows().hint("merge"), "text_sha256").drop("first_id")
        return (
            copies.join(decided, "text_sha256")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256")
        )


def kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``decisions`` keeps, with their columns, one for each distinct text."""
    # As one column, the documents' own columns can't clash with those added.
    rows = documents.select(F.struct("*").alias("row"), "doc_id", text_digest(F.col("text")).alias("text_sha256"))
    kept = decisions.where("kept").select("doc_id", "text_sha256")
    same = (rows["text_sha256"] == kept["text_sha256"]) & rows["doc_id"].eqNullSafe(kept["doc_id"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["text_sha256"]).select("row.*")
