"""Batch report jobs: the failed-request report, the configured report runs, and the typed-table ingest."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loglens.functions.tokens import token_count
from loglens.operators import formatting, parse, reports
from loglens.operators.layout import by_file_line, line_partitions
from loglens.operators.ordering import report_order, with_sequence
from loglens.plans.registry import run_analysis
from loglens.session import new_work_dir
from loglens.sinks.console import print_lines
from loglens.sinks.files import write_day_partitioned, write_text_report
from loglens.sources.tables import access_log, read_table, table_path
from loglens.sources.text_files import path_exists, read_log_lines

# Folder names of the written reports.
FAILED_REPORT_FOLDER = "failedRequest"
ACCESS_REPORT_FOLDERS = {
    "failed": "failedRequest",
    "ajax": "successAjax",
    "post": "postRequest",
    "get": "getRequest",
    "pv_average_time": "pvAverageTime",
    "data_usage": "dataUsage",
}
KNOWN_ANALYSES = ("ip_hits", "access_reports")
# Written order and line layout of each access report.
REPORT_LAYOUTS = {
    "failed": lambda: (report_order("url_count"), formatting.url_count_line("failed")),
    "ajax": lambda: (report_order("url_count"), formatting.url_count_line("ajax")),
    "post": lambda: (report_order("url_count"), formatting.url_count_line("post")),
    "get": lambda: (report_order("url_count"), formatting.url_count_line("get")),
    "pv_average_time": lambda: (report_order("day_views"), formatting.pv_average_time_line()),
    "data_usage": lambda: (report_order("day_kb"), formatting.data_usage_line()),
}


# ---- the failed-request report job ------------------------------------------------

def _read_lines(spark: SparkSession, input_path: str, input_format: str) -> DataFrame:
    if input_format == "text":
        return read_log_lines(spark, input_path)
    return spark.read.format(input_format).load(input_path).select("log_file", "line_no", "value")


def run_failed_request_report(
    spark: SparkSession, input_path: str, output_dir: str, input_format: str = "text"
) -> DataFrame | None:
    """From a log folder to ``<output_dir>/failedRequest``: failed requests per URL, most frequent first.

    Returns ``None`` without writing if ``input_path`` does not exist.  The
    written folder must not exist yet.  Returns ``seq, url, hits`` as written.
    """
    if not path_exists(spark, input_path):
        return None
    parsed = parse.parse_access_log(_read_lines(spark, input_path, input_format))
    numbered = with_sequence(reports.failed_requests(parsed), report_order("url_count"))
    write_text_report(numbered.select(formatting.url_count_line("failed").alias("line")), f"{output_dir}/{FAILED_REPORT_FOLDER}")
    return numbered.select("seq", "url", "hits")


def failed_request_report_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The failed-request report job over the ``access_log`` line table of a folder."""
    out = output_dir or new_work_dir(spark, "failed-report")
    result = run_failed_request_report(spark, table_path(tables_dir, "access_log"), out, input_format="parquet")
    if result is None:
        schema = StructType([StructField("seq", LongType()), StructField("url", StringType()), StructField("hits", LongType())])
        return spark.createDataFrame([], schema)
    return result


# ---- configured report runs ------------------------------------------------------

@dataclass(frozen=True)
class ReportEntry:
    job_id: int
    topic: str
    analysis: str
    source_path: str


def source_filter(source_path: str):
    """Rows whose ``log_file`` starts with ``source_path``, or matches it when it holds ``*`` (any text but ``/``)."""
    if "*" not in source_path:
        return F.startswith(F.col("log_file"), F.lit(source_path))
    pattern = "^" + "[^/]*".join(re.escape(part) for part in source_path.split("*")) + "$"
    return F.col("log_file").rlike(pattern)


def entry_status(entries: list[ReportEntry]) -> dict[int, str]:
    """``ran``, ``duplicate_topic`` or ``unknown_analysis`` per entry, in job_id order."""
    seen: set[str] = set()
    status: dict[int, str] = {}
    for e in sorted(entries, key=lambda e: e.job_id):
        if e.topic in seen:
            status[e.job_id] = "duplicate_topic"
        elif e.analysis not in KNOWN_ANALYSES:
            status[e.job_id] = "unknown_analysis"
        else:
            status[e.job_id] = "ran"
        seen.add(e.topic)
    return status


def _row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several cached reports, computed in one job."""
    tagged = [df.select(F.lit(kind).alias("kind")) for kind, df in frames.items()]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionAll(df)
    counts = {r.kind: r.n for r in union.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {kind: int(counts.get(kind, 0)) for kind in frames}


def _write_report(rows: DataFrame, order, line, folder: str) -> None:
    """Write a report's rows as lines, in order over its files."""
    write_text_report(rows.orderBy(*order).select(line.alias("line")), folder)


def _write_reports(frames: dict[str, DataFrame], layouts: dict, folders: dict[str, str], topic_dir: str) -> int:
    """Cache each report, count them all in one job, write each to its folder; return the total row count."""
    cached = {kind: df.persist() for kind, df in frames.items()}
    try:
        counts = _row_counts(cached)
        for kind, rows in cached.items():
            order, line = layouts[kind]
            _write_report(rows, order, line, f"{topic_dir}/{folders[kind]}")
    finally:
        for df in cached.values():
            df.unpersist()
    return sum(counts.values())


def entry_summary(lines: DataFrame, entries: list[ReportEntry]) -> DataFrame:
    """One aggregate over all sources, from which every entry's line count and reports follow.

    Each line is read and parsed once, then counted for every entry whose
    source holds it: by IP for ``ip_hits``, and as in :func:`reports.access_cube`
    for ``access_reports``.  ``job_id`` tells the entries apart.  The result is
    bounded by IPs and days x URLs, not by the log.
    """
    wanted = F.filter(F.array(*(F.when(source_filter(e.source_path), F.lit(e.job_id)) for e in entries)), lambda i: i.isNotNull())
    read = reduce(or_, (source_filter(e.source_path) for e in entries))
    parsed = parse.parse_all_lines(lines.where(read)).withColumn("job_id", F.explode(wanted))
    by_ip = F.col("job_id").isin([e.job_id for e in entries if e.analysis == "ip_hits"])
    only = lambda condition, names: {c: F.when(condition, F.col(c)) for c in names}
    keyed = parsed.withColumns(only(by_ip, ["ip"]) | only(~by_ip, ["day", "url", "status", "method"]))
    return reports.access_cube(keyed, extra_keys=("job_id", "short", "ip"))


def run_configured_reports(
    spark: SparkSession, entries: list[ReportEntry], lines: DataFrame, output_dir: str, echo: bool = True
) -> DataFrame:
    """Run each entry's analysis over its source lines and write its reports under ``<output_dir>/<topic>/``.

    All entries together scan and parse the log once: :func:`entry_summary` is
    written to a work folder, and every line count and report is read from
    there.  Rejected entries are recorded and not run.
    """
    status = entry_status(entries)
    running = [e for e in entries if status[e.job_id] == "ran"]
    if running:
        path = f"{new_work_dir(spark, 'report-summary')}/summary"
        entry_summary(lines, running).write.partitionBy("job_id").parquet(path)
        summaries = spark.read.parquet(path)
    results = []
    for e in sorted(entries, key=lambda e: e.job_id):
        if status[e.job_id] != "ran":
            results.append((e.job_id, e.topic, e.analysis, status[e.job_id], None, None))
            continue
        summary = summaries.where(F.col("job_id") == e.job_id)
        source_lines = summary.agg(F.sum("requests")).first()[0] or 0
        parsed_summary = summary.where(~F.col("short"))
        if e.analysis == "ip_hits":
            frames = {"ip_hits": parsed_summary.groupBy("ip").agg(F.sum("requests").alias("hits"))}
            layouts = {"ip_hits": (report_order("ip_count"), formatting.ip_count_line())}
            folders = {"ip_hits": "ipHits"}
        else:
            frames = {kind: reports.report_from_cube(parsed_summary, kind) for kind in ACCESS_REPORT_FOLDERS}
            layouts = {kind: REPORT_LAYOUTS[kind]() for kind in ACCESS_REPORT_FOLDERS}
            folders = ACCESS_REPORT_FOLDERS
        report_total = _write_reports(frames, layouts, folders, f"{output_dir}/{e.topic}")
        if echo and e.analysis == "ip_hits":
            order, line = layouts["ip_hits"]
            print_lines(frames["ip_hits"].orderBy(*order).select(line.alias("line")))
        results.append((e.job_id, e.topic, e.analysis, "ran", int(source_lines), report_total))
    schema = "job_id BIGINT, topic STRING, analysis STRING, status STRING, source_lines BIGINT, report_rows BIGINT"
    return spark.createDataFrame(results, schema)


def report_entries(jobs: DataFrame) -> list[ReportEntry]:
    """The configured entries (a handful of rows of settings) as driver-side values."""
    rows = jobs.select("job_id", "topic", "analysis", "source_path").collect()
    return [ReportEntry(int(r.job_id), r.topic, r.analysis, r.source_path) for r in rows]


def configured_reports_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           echo: bool = True) -> DataFrame:
    """Run the ``report_jobs`` entries of a table folder over its ``access_log``; print the IP reports."""
    out = output_dir or new_work_dir(spark, "configured-reports")
    entries = report_entries(read_table(spark, tables_dir, "report_jobs"))
    return run_configured_reports(spark, entries, access_log(spark, tables_dir), out, echo=echo)


# ---- typed table ingest ------------------------------------------------------------

def ingest_access_log(lines: DataFrame, table_dir: str, quarantine_dir: str, report_tz: str = "UTC") -> None:
    """Write the day-partitioned typed request table and the quarantine of short lines; replace on rerun.

    Copies of one (log_file, line_no) are identical, so the length test
    splits the input before deduplication: each side drops its copies with
    its own shuffle keyed by the file line, and the short lines, a small
    fraction, never travel with the long ones.
    """
    n = line_partitions(lines)
    long_enough = token_count("value") >= F.lit(parse.MIN_ACCESS_TOKENS)
    short = by_file_line(lines.where(~long_enough).select("log_file", "line_no", "value"), n).distinct()
    short.write.mode("overwrite").parquet(quarantine_dir)
    kept = by_file_line(lines.where(long_enough).select("log_file", "line_no", "value"), n).distinct()
    typed = parse.parse_access_log(kept, report_tz).select(*parse.PARSED_COLUMNS)
    write_day_partitioned(typed, table_dir, mode="overwrite")


def read_request_table(spark: SparkSession, table_dir: str, first_day: str | None = None,
                       last_day: str | None = None) -> DataFrame:
    """The typed request table; a day range prunes whole day folders before any file is opened.

    The reports in :mod:`loglens.operators.reports` take this table as it is,
    so daily reports need not reparse raw logs.
    """
    # Without a schema an empty table can't be read, and one without any known day has no type for it.
    empty = spark.createDataFrame([], "log_file STRING, line_no BIGINT, value STRING")
    table = spark.read.schema(parse.parse_access_log(empty).select(*parse.PARSED_COLUMNS).schema).parquet(table_dir)
    if first_day:
        table = table.where(F.col("day") >= F.to_date(F.lit(first_day)))
    if last_day:
        table = table.where(F.col("day") <= F.to_date(F.lit(last_day)))
    return table.select(*parse.PARSED_COLUMNS)


def access_log_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the folder's ``access_log`` into a day-partitioned request table and return the table as written."""
    out = output_dir or new_work_dir(spark, "ingest")
    ingest_access_log(access_log(spark, tables_dir), f"{out}/requests", f"{out}/quarantine")
    return read_request_table(spark, f"{out}/requests")


def custom_report(spark: SparkSession, tables_dir: str, name: str = "status_classes") -> DataFrame:
    """Apply a registered analysis, chosen by name, to the parsed access log."""
    return run_analysis(parse.parse_access_log(access_log(spark, tables_dir)), name)
