"""Daily summaries kept as tables: reports for a range of days, and updates when late log files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import parse, reports
from loglens.operators.layout import by_file_line, line_partitions
from loglens.plans.report_jobs import ingest_access_log, read_request_table
from loglens.session import new_work_dir
from loglens.sinks.files import write_day_partitioned
from loglens.sources.tables import access_log

SUMMARY_SCHEMA = "day DATE, url STRING, views BIGINT, avg_ms BIGINT, kb DOUBLE"


def reports_from_request_table(spark: SparkSession, tables_dir: str, from_day: str = "2017-05-08", to_day: str = "2017-05-14",
                               output_dir: str | None = None) -> DataFrame:
    """Successful and failed requests per URL for a range of days, from the ingested request table.

    Only the folders of those days are read.  Requests and distinct clients
    of the same days are written beside it as ``daily_ip_hits`` and
    ``daily_unique_ips``.
    """
    out = output_dir or new_work_dir(spark, "request-reports")
    ingest_access_log(access_log(spark, tables_dir), f"{out}/requests", f"{out}/quarantine")
    requests = read_request_table(spark, f"{out}/requests", from_day, to_day)
    reports.daily_ip_hits(requests).write.parquet(f"{out}/daily_ip_hits")
    reports.daily_unique_ips(requests).write.parquet(f"{out}/daily_unique_ips")
    return reports.daily_url_outcomes(requests)


def _summary(lines: DataFrame, wanted: Column | None = None) -> DataFrame:
    """The daily URL summary with each file line counted once; days are chosen before anything is shuffled."""
    parsed = parse.parse_access_log(lines)
    chosen = parsed if wanted is None else parsed.where(wanted)
    fields = chosen.select("log_file", "line_no", "day", "url", "status", "bytes", "process_ms")
    return reports.daily_url_summary(by_file_line(fields, line_partitions(lines)).distinct())


def write_daily_summary(lines: DataFrame, folder: str) -> None:
    """Write the daily URL summary of ``lines`` as a table partitioned by day."""
    write_day_partitioned(_summary(lines), folder)


def update_daily_summary(lines: DataFrame, is_new: Column, folder: str) -> DataFrame:
    """Summarise again each day that a new line falls on, replace those days in ``folder`` and return them.

    ``lines`` holds old and new files; ``is_new`` tells them apart.  Other
    days' files stay as they are.  The days are a short list, at most one
    entry per calendar day, and running the update again changes nothing.
    """
    spark = lines.sparkSession
    touched = [r["day"] for r in parse.parse_access_log(lines.where(is_new)).select("day").distinct().collect()]
    wanted = F.col("day").isin([d for d in touched if d is not None])
    if None in touched:
        wanted = F.col("day").isNull() | F.coalesce(wanted, F.lit(False))
    summary = _summary(lines, wanted).hint("rebalance", "day")
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)
    table = spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
    return table.where(wanted).select("day", "url", "views", "avg_ms", "kb")


def daily_summary_backfill(spark: SparkSession, tables_dir: str, cutoff: str = "2017-05-31-00",
                           output_dir: str | None = None) -> DataFrame:
    """Summarise the log files written before ``cutoff``, then bring the table up to date with the others.

    ``cutoff`` compares with the hour of writing that a log file's name ends in.
    """
    folder = f"{output_dir or new_work_dir(spark, 'summary-backfill')}/summary"
    lines = access_log(spark, tables_dir)
    is_new = F.right(F.col("log_file"), F.lit(13)) >= F.lit(cutoff)
    write_daily_summary(lines.where(~is_new), folder)
    return update_daily_summary(lines, is_new, folder)
