"""Access-log jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the input
tables (``<folder>/access_log.parquet`` and so on) and returns the job's
result as a DataFrame.  Reports are returned in their written order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.tokens import token_array, token_at, token_count
from loglens.functions.urls import normalize_url
from loglens.operators import formatting, layout, logfiles, parse, quantiles, reports, sampling, text_counts, visits
from loglens.operators.ordering import report_order, with_sequence
from loglens.sources.tables import access_log


def _parsed(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    return parse.parse_access_log(access_log(spark, tables_dir), report_tz)


# ---- parsing -----------------------------------------------------------------

def parse_access_log(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Typed request rows of every line with at least 10 tokens, unparsable fields NULL and noted."""
    return _parsed(spark, tables_dir, report_tz).select(*parse.PARSED_COLUMNS)


def normalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw URL token with its cache-buster-free form and the number of lines carrying it."""
    lines = access_log(spark, tables_dir)
    kept = lines.where(token_count("value") >= F.lit(parse.MIN_ACCESS_TOKENS))
    raw = kept.select(token_at(token_array("value"), 6).alias("url_raw"))
    counts = raw.groupBy("url_raw").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("url_raw", normalize_url("url_raw").alias("url"), "lines")


def request_day(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Instant and report day of every line with at least 10 tokens, in ``report_tz``."""
    return parse.request_day(access_log(spark, tables_dir), report_tz)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of every line: ``log_file, line_no, pos, word``."""
    return parse.tokenize_lines(access_log(spark, tables_dir))


def lines_with_min_tokens(spark: SparkSession, tables_dir: str, min_tokens: int = 10) -> DataFrame:
    """Lines with at least ``min_tokens`` tokens (10 for parsed reports, 23 for raw counts), with their token count."""
    return parse.lines_with_min_tokens(access_log(spark, tables_dir), min_tokens)


def parse_server_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server records (client IP, log time, validity flag) of every line with at least 9 tokens."""
    return parse.parse_server_log(access_log(spark, tables_dir))


# ---- per-URL and per-IP reports ------------------------------------------------

def failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests per URL (any status but 200), most frequent first."""
    return reports.failed_requests(_parsed(spark, tables_dir)).orderBy(*report_order("url_count"))


def ajax_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful AJAX requests (``.action`` or ``.spr`` in the URL) per URL, most frequent first."""
    return reports.ajax_requests(_parsed(spark, tables_dir)).orderBy(*report_order("url_count"))


def post_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful POST requests per URL, most frequent first."""
    return reports.post_requests(_parsed(spark, tables_dir)).orderBy(*report_order("url_count"))


def get_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful GET requests per URL (``get`` is not ``GET``), most frequent first."""
    return reports.get_requests(_parsed(spark, tables_dir)).orderBy(*report_order("url_count"))


def url_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of any status per URL, most frequent first."""
    return reports.url_hits(_parsed(spark, tables_dir)).orderBy(*report_order("url_count"))


def ip_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests per client IP, least frequent first."""
    return reports.ip_hits(_parsed(spark, tables_dir)).orderBy(*report_order("ip_count"))


def failed_requests_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests per URL and status, to tell missing pages from server errors and redirects."""
    return reports.failed_requests_by_status(_parsed(spark, tables_dir))


# ---- daily reports -------------------------------------------------------------

def daily_failed_requests(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Failed requests per report day and URL; a NULL day collects lines whose time did not parse."""
    return reports.daily_failed_requests(_parsed(spark, tables_dir, report_tz))


def daily_ip_hits(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Requests of any status per report day and client IP."""
    return reports.daily_ip_hits(_parsed(spark, tables_dir, report_tz))


def daily_page_views(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Successful requests per report day and URL, in day, views, URL order."""
    return reports.daily_page_views(_parsed(spark, tables_dir, report_tz)).orderBy(*report_order("day_views"))


def daily_latency(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Views and mean latency in whole milliseconds per report day and URL, in day, views, URL order."""
    return reports.daily_latency(_parsed(spark, tables_dir, report_tz)).orderBy(*report_order("day_views"))


def daily_data_usage(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Kilobytes served per report day and URL for successful requests, in day, kilobytes, URL order."""
    return reports.daily_data_usage(_parsed(spark, tables_dir, report_tz)).orderBy(*report_order("day_kb"))


def daily_url_summary(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Views, mean latency and kilobytes per report day and URL from one aggregation."""
    return reports.daily_url_summary(_parsed(spark, tables_dir, report_tz))


def daily_unique_ips(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Exact distinct client IPs and requests per report day."""
    return reports.daily_unique_ips(_parsed(spark, tables_dir, report_tz))


def approx_daily_unique_ips(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Estimated distinct client IPs (HyperLogLog, about 1% error) and exact requests per report day."""
    return reports.approx_daily_unique_ips(_parsed(spark, tables_dir, report_tz))


def top_failed_urls_daily(spark: SparkSession, tables_dir: str, k: int = 10, report_tz: str = "UTC") -> DataFrame:
    """The ``k`` URLs with most failed requests per report day, ranked 1 to ``k``."""
    return reports.top_failed_urls_daily(_parsed(spark, tables_dir, report_tz), k)


# ---- percentiles ---------------------------------------------------------------

def url_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 95th and 99th percentile latency per URL of successful requests."""
    return quantiles.url_latency_quantiles(_parsed(spark, tables_dir))


def approx_url_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per URL, each within 0.1% of the ranks."""
    return quantiles.approx_url_latency_quantiles(_parsed(spark, tables_dir))


# ---- raw-line counts -----------------------------------------------------------

def total_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens over every line, with no length filter: one row."""
    return text_counts.total_tokens(access_log(spark, tables_dir))


def ip_hits_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per first token of long lines (23 tokens or more), in IP text order."""
    return text_counts.ip_hits_raw(access_log(spark, tables_dir)).orderBy(*report_order("ip_key"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over lines of 23 tokens or more, in word order."""
    return text_counts.word_count(access_log(spark, tables_dir)).orderBy(*report_order("word_key"))


# ---- log files -----------------------------------------------------------------

def dedup_shipped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file line with the number of copies the forwarder shipped."""
    return logfiles.dedup_shipped_lines(access_log(spark, tables_dir))


def log_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: host, kind, lines, last line number, UTF-8 bytes and the span of request times."""
    return logfiles.log_file_inventory(access_log(spark, tables_dir))


def parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, short lines, and kept lines whose time, bytes or latency did not parse."""
    return logfiles.parse_error_summary(access_log(spark, tables_dir))


def grep_logs(
    spark: SparkSession, tables_dir: str, file_match: str = "error.log", pattern: str = r".*\[error\].*"
) -> DataFrame:
    """Lines of files whose name contains ``file_match`` that match ``pattern`` in full once trimmed."""
    return logfiles.grep_logs(access_log(spark, tables_dir), file_match, pattern)


# ---- sampling and layout ---------------------------------------------------------

def sample_exact(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 7) -> DataFrame:
    """Exactly ``k`` lines drawn uniformly without replacement, the same for a seed."""
    return sampling.sample_exact(access_log(spark, tables_dir), k, seed, ["log_file", "line_no", "value"])


def partition_by_host(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Per URL host: rows and distinct partitions after the host layout (always 1)."""
    return layout.host_placement(layout.partition_by_host(_parsed(spark, tables_dir), n))


# ---- rendered reports ------------------------------------------------------------

def report_rows(parsed: DataFrame, report: str) -> tuple[DataFrame, list, object]:
    """Rows, written order and line layout of a named report."""
    if report in formatting.URL_COUNT_PREFIXES:
        builders = {
            "failed": reports.failed_requests,
            "ajax": reports.ajax_requests,
            "post": reports.post_requests,
            "get": reports.get_requests,
        }
        return builders[report](parsed), report_order("url_count"), formatting.url_count_line(report)
    if report == "pv_average_time":
        return reports.daily_latency(parsed), report_order("day_views"), formatting.pv_average_time_line()
    if report == "data_usage":
        return reports.daily_data_usage(parsed), report_order("day_kb"), formatting.data_usage_line()
    if report == "page_views":
        return reports.daily_page_views(parsed), report_order("day_views"), formatting.page_views_line()
    if report == "ip_hits":
        return reports.ip_hits(parsed), report_order("ip_count"), formatting.ip_count_line()
    raise ValueError(f"unknown report {report!r}")


def report_text_lines(spark: SparkSession, tables_dir: str, report: str = "failed") -> DataFrame:
    """The report's text lines with their 1-based position in written order: ``seq, line``.

    ``report`` is one of failed, ajax, post, get, pv_average_time,
    data_usage, page_views or ip_hits.
    """
    rows, order, line = report_rows(_parsed(spark, tables_dir), report)
    numbered = with_sequence(rows, order)
    return numbered.select("seq", line.alias("line"))


# ---- client and status health ---------------------------------------------------

def daily_status_classes(spark: SparkSession, tables_dir: str, report_tz: str = "UTC") -> DataFrame:
    """Requests per report day and status class, a quick health view of the service."""
    return reports.daily_status_classes(_parsed(spark, tables_dir, report_tz))


def ip_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, failed requests, server errors and the failed share, to spot failing or abusive clients."""
    return reports.ip_error_rates(_parsed(spark, tables_dir))


def url_host_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and failed requests per URL host of absolute URLs, to see load and errors per edge host."""
    return reports.url_host_hits(_parsed(spark, tables_dir))


# ---- visits ---------------------------------------------------------------------

def client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each client's requests grouped into visits, to see how long and how intensively clients use the console."""
    return visits.client_sessions(_parsed(spark, tables_dir), gap_minutes)


def broken_link_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that send clients to missing URLs, so that their links can be repaired."""
    return visits.broken_link_sources(access_log(spark, tables_dir))
