"""Device-term table jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import prepare
from loglens.session import ensure_checkpoint_dir, new_work_dir
from loglens.sinks.files import read_xml_as_text, write_xml
from loglens.sources.tables import read_table

TERM_TEXT_COLUMNS = ["device_sn", "fee", "paid_time", "contact", "phone", "remark"]
TERM_COLUMNS = ["term_id", "device_sn", "term_type", "start_ms", "fee", "paid_time", "contact", "phone", "remark"]


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_terms").select(*TERM_COLUMNS)


def clean_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device terms with blank text (NULL or only characters up to U+0020) turned to NULL."""
    return prepare.clean_missing_values(_terms(spark, tables_dir), TERM_TEXT_COLUMNS)


def fill_missing_as_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device terms with every value as text and NULL as ``''``, ready for export."""
    return prepare.fill_missing_as_empty(_terms(spark, tables_dir))


def normalize_hex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical device ids with their term count and number of raw spellings."""
    return prepare.normalize_hex_ids(_terms(spark, tables_dir))


def profile_text_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 bytes of each text column per term type: rows, total and largest."""
    return prepare.profile_text_bytes(_terms(spark, tables_dir), "term_type", TERM_TEXT_COLUMNS)


def standardize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee text as a two-decimal amount (half-up) and display string (half-even)."""
    return prepare.standardize_amounts(_terms(spark, tables_dir))


def normalize_timestamps(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Paid and start times conformed to instants, epoch seconds, compact stamps and a month bucket."""
    return prepare.normalize_timestamps(_terms(spark, tables_dir), zone)


def expiry_schedule(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Start and expiry instant of each term: 3, 6 or 12 months on the wall clock of ``zone``."""
    return prepare.expiry_schedule(_terms(spark, tables_dir), zone)


def validate_formats(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rules: dict[str, str] | None = None
) -> DataFrame:
    """Split terms into valid and rejected tables by the format rules; return failures per rule.

    The rejected table carries ``failed_rules``.  Both tables and the
    counts come from the same input; the counts are one aggregation.
    """
    terms = _terms(spark, tables_dir)
    out = out_dir or new_work_dir(spark, "validate-formats")
    valid, rejected = prepare.split_by_rules(terms, rules)
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return prepare.rule_counts(terms, rules)


def conform_device_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None, zone: str = "UTC") -> DataFrame:
    """Write valid conformed rows to the conformed table and invalid ones, with rule names, to quarantine.

    The conformed rows are computed once and checkpointed, then split, so
    both writes and the returned rows agree even if executors are lost.
    """
    out = out_dir or new_work_dir(spark, "conform-terms")
    ensure_checkpoint_dir(spark)
    conformed = prepare.conform_device_terms(_terms(spark, tables_dir), zone).checkpoint(eager=True)
    conformed.where("valid").drop("failed_rules").write.mode("overwrite").parquet(f"{out}/conformed")
    conformed.where("NOT valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    return conformed.drop("failed_rules")


def xml_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the terms as XML ``<term>`` elements and return the files read back, every value as text."""
    out = out_dir or new_work_dir(spark, "xml-export")
    folder = f"{out}/terms_xml"
    write_xml(_terms(spark, tables_dir), folder, row_tag="term", root_tag="terms")
    return read_xml_as_text(spark, folder, "term", TERM_COLUMNS)
