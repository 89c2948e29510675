"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with their columns; the last returns token ids.  :func:`run` writes what
a stage returns as Parquet and reads it again for the next one, so a stage that
fails can be run again on its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import decontamination, exact_dedup, jobs, ngram_join, pieces
from loglens.llm.quality import accepted_documents
from loglens.session import new_work_dir
from loglens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return accepted_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.kept_documents(docs, jobs.new_index(spark).add(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return ngram_join.one_of_each_class(docs, ngram_join.near_duplicate_classes(docs))


def keep_free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return decontamination.clean_documents(docs, leaks)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of what is left."""
    return pieces.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_distinct_texts),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_free_of_benchmarks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
