"""Jobs over a folder of Parquet tables: each applies one operator to a whole table.

The folder holds ``documents`` (``doc_id, text, lang, ...``), ``labels``
(``doc_id, quality, toxic``), ``benchmark`` (``item_id, text``) and ``pages``
(``page_id, url, html``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    credentials, decontamination, exact_dedup, interpolation, licenses, ngram_join, pieces, quality, repeated_passages,
    source_divergence, warc,
)
from loglens.session import new_work_dir
from loglens.sources.tables import read_table


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.scan_secrets(read_table(spark, tables_dir, "documents"))


def new_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty digest index in a new folder, with as many buckets as the session has shuffle partitions."""
    path = new_work_dir(spark, "digest-index")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return exact_dedup.DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, buckets)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text."""
    return new_index(spark).add(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return ngram_join.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document, and whether it is accepted."""
    return quality.classify_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")).drop("digest")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold of each."""
    path = f"{new_work_dir(spark, 'archives')}/captures"
    warc.write_captures(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_records(spark, path)
    digested = records.withColumns({"payload_bytes": F.octet_length("payload"), "payload_sha256": F.sha2("payload", 256)})
    captures = f"{new_work_dir(spark, 'archives')}/assembled"
    warc.assemble_captures(digested.drop("payload")).write.parquet(captures)
    return warc.captured_pages(spark.read.parquet(captures))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats from earlier ones, and the digest of what is left."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"), piece_model())


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their use of words."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a language model of six in seven of them, chosen by id."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return interpolation.score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
