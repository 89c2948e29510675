"""Request reports over the parsed access log.

Every report is one ``groupBy`` with built-in aggregates, which Spark runs
as a partial (map-side) plus final hash aggregation: a hot key such as a
health-probe client that writes a tenth of the log is pre-summed inside
each input task, so the shuffle carries one row per key and task.

Status and method compare as exact, case-sensitive text.  A NULL ``day``
(stamp that did not parse) is a group of its own.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.urls import url_host

SUCCESS_STATUS = "200"
# URL markers of AJAX endpoints, as one regex alternation.
AJAX_MARKERS = (".action", ".spr")
AJAX_PATTERN = "|".join(m.replace(".", r"\.") for m in AJAX_MARKERS)


# ---- row filters -------------------------------------------------------------

def failed(parsed: DataFrame) -> DataFrame:
    """Requests whose status is anything but exactly ``200`` (redirects and not-modified included)."""
    return parsed.where(F.col("status") != F.lit(SUCCESS_STATUS))


def successful(parsed: DataFrame) -> DataFrame:
    """Requests whose status is exactly ``200``."""
    return parsed.where(F.col("status") == F.lit(SUCCESS_STATUS))


def ajax(parsed: DataFrame) -> DataFrame:
    """Successful requests whose normalised URL contains ``.action`` or ``.spr`` anywhere.

    One regex test, so the filter references the URL expression once.
    """
    return successful(parsed).where(F.col("url").rlike(AJAX_PATTERN))


def with_method(parsed: DataFrame, method: str) -> DataFrame:
    """Successful requests with exactly this method (``get`` is not ``GET``)."""
    return successful(parsed).where(F.col("method") == F.lit(method))


# ---- keyed counts ------------------------------------------------------------

def count_by(rows: DataFrame, keys: list[str], name: str = "hits") -> DataFrame:
    """Rows per ``keys`` as a column named ``name``."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def url_hits(parsed: DataFrame) -> DataFrame:
    """Requests of any status per normalised URL: ``url, hits``."""
    return count_by(parsed, ["url"])


def failed_requests(parsed: DataFrame) -> DataFrame:
    """Failed requests per URL: ``url, hits``."""
    return count_by(failed(parsed), ["url"])


def ajax_requests(parsed: DataFrame) -> DataFrame:
    """Successful AJAX requests per URL: ``url, hits``."""
    return count_by(ajax(parsed), ["url"])


def post_requests(parsed: DataFrame) -> DataFrame:
    """Successful POST requests per URL: ``url, hits``."""
    return count_by(with_method(parsed, "POST"), ["url"])


def get_requests(parsed: DataFrame) -> DataFrame:
    """Successful GET requests per URL: ``url, hits``."""
    return count_by(with_method(parsed, "GET"), ["url"])


def ip_hits(parsed: DataFrame) -> DataFrame:
    """Parsed requests of any status per client IP (exact text): ``ip, hits``."""
    return count_by(parsed, ["ip"])


def failed_requests_by_status(parsed: DataFrame) -> DataFrame:
    """Failed requests per URL and status: ``url, status, hits``."""
    return count_by(failed(parsed), ["url", "status"])


def daily_failed_requests(parsed: DataFrame) -> DataFrame:
    """Failed requests per day and URL: ``day, url, hits``."""
    return count_by(failed(parsed), ["day", "url"])


def daily_ip_hits(parsed: DataFrame) -> DataFrame:
    """Requests per day and client IP: ``day, ip, hits``."""
    return count_by(parsed, ["day", "ip"])


def daily_page_views(parsed: DataFrame) -> DataFrame:
    """Successful requests per day and URL: ``day, url, views``."""
    return count_by(successful(parsed), ["day", "url"], "views")


# ---- measures ----------------------------------------------------------------

def exact_sum(column: str) -> Column:
    """Sum in DECIMAL(38,0): exact, and no overflow error however large the logged values are."""
    return F.sum(F.col(column).cast("decimal(38,0)"))


def floor_mean(total: str, n: str) -> Column:
    """``floor(total / n)`` in exact arithmetic over two named integral columns; NULL when ``n`` is 0."""
    return F.expr(f"CASE WHEN {n} > 0 THEN ({total} - pmod({total}, {n})) div {n} END")


def kilobytes(total_bytes: Column) -> Column:
    """Bytes to kilobytes of 1,000 bytes, rounded once, half away from zero, to 2 decimals, as DOUBLE.

    The division is exact in DECIMAL; only the final value becomes a double.
    """
    exact = total_bytes.cast("decimal(38,0)") / F.lit(Decimal(1000)).cast("decimal(4,0)")
    return F.round(exact, 2).cast("double")


def daily_url_summary(parsed: DataFrame) -> DataFrame:
    """Views, mean latency and kilobytes of successful requests per (day, url), in one aggregation."""
    sums = successful(parsed).groupBy("day", "url").agg(
        F.count(F.lit(1)).alias("views"),
        exact_sum("process_ms").alias("_ms_sum"),
        F.count("process_ms").alias("_ms_n"),
        exact_sum("bytes").alias("_bytes"),
    )
    return sums.select(
        "day", "url", "views",
        floor_mean("_ms_sum", "_ms_n").alias("avg_ms"),
        kilobytes(F.col("_bytes")).alias("kb"),
    )


def daily_url_outcomes(parsed: DataFrame) -> DataFrame:
    """The daily URL summary of successful requests, with the number of ``failed`` ones, in one aggregation."""
    ok = F.col("status") == F.lit(SUCCESS_STATUS)
    measured = parsed.select("day", "url", ok.alias("ok"), *[F.when(ok, F.col(c)).alias(c) for c in ("process_ms", "bytes")])
    sums = measured.groupBy("day", "url").agg(
        F.count_if("ok").alias("views"),
        exact_sum("process_ms").alias("_ms_sum"),
        F.count("process_ms").alias("_ms_n"),
        exact_sum("bytes").alias("_bytes"),
        F.count_if(~F.col("ok")).alias("failed"),
    )
    return sums.select("day", "url", "views", floor_mean("_ms_sum", "_ms_n").alias("avg_ms"),
                       kilobytes(F.col("_bytes")).alias("kb"), "failed")


def daily_latency(parsed: DataFrame) -> DataFrame:
    """``day, url, views, avg_ms``: rows without latency count as views but stay out of the mean."""
    return daily_url_summary(parsed).select("day", "url", "views", "avg_ms")


def daily_data_usage(parsed: DataFrame) -> DataFrame:
    """``day, url, kb``; NULL when every row of the group has unparsable bytes."""
    return daily_url_summary(parsed).select("day", "url", "kb")


# ---- distinct clients ----------------------------------------------------------

def daily_unique_ips(parsed: DataFrame) -> DataFrame:
    """Exact distinct IPs and request count per day.

    Two explicit aggregations: requests per (day, ip), pre-aggregated
    map-side so a hot client collapses to one row per task, then per day
    the number of those rows and the sum of their requests.  This avoids
    the row expansion Spark plans for a distinct count next to a plain one.
    """
    per_ip = parsed.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("_requests"))
    return per_ip.groupBy("day").agg(
        F.count("ip").alias("unique_ips"),
        F.sum("_requests").alias("requests"),
    )


def approx_daily_unique_ips(parsed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct IPs per day; a fixed-size sketch per group, no per-IP shuffle."""
    return parsed.groupBy("day").agg(
        F.approx_count_distinct("ip", rsd=relative_sd).cast("double").alias("unique_ips_est"),
        F.count(F.lit(1)).alias("requests"),
    )


# ---- ranking -----------------------------------------------------------------

def top_k_per_group(counts: DataFrame, group: str, key: str, measure: str, k: int, buckets: int = 64) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` per ``group`` (ties by ``key`` ascending), ranked 1..k.

    Two window passes so no task ever ranks a whole group: rows are first
    ranked within (group, hash bucket of the key) and only each bucket's
    top ``k`` survive; the final ranking per group then sees at most
    ``k x buckets`` rows, however many keys or rows the group has.  A
    group's true top ``k`` are always among its buckets' top ``k``.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    survivors = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= F.lit(k))
    )
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= F.lit(k)).drop("_bucket", "_local")


def top_failed_urls_daily(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` URLs with most failed requests per day: ``day, rank, url, hits``.

    Ranks the already aggregated (day, url) counts with a bucketed two-pass
    top-k, so neither a busy day nor a day with millions of distinct URLs
    lands in one task.
    """
    top = top_k_per_group(daily_failed_requests(parsed), "day", "url", "hits", k)
    return top.select("day", "rank", "url", "hits")


# ---- all access reports from one pass -------------------------------------------

def access_cube(parsed: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One aggregation from which every access report can be derived.

    Rows are grouped by (day, url, success flag, method class) with request
    counts and latency and byte sums.  The result is bounded by days x URLs
    x a few classes, not by the log size, so several reports can share it
    (cached) instead of caching or rescanning the parsed log.
    ``extra_keys`` adds grouping columns, such as the short-line flag of
    :func:`loglens.operators.parse.parse_all_lines`.
    """
    method = F.col("method")
    method_class = F.when(method.isin("GET", "POST"), method).otherwise(F.lit("other"))
    return parsed.groupBy(
        *extra_keys,
        "day", "url", (F.col("status") == F.lit(SUCCESS_STATUS)).alias("ok"), method_class.alias("method_class"),
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        exact_sum("process_ms").alias("ms_sum"),
        F.count("process_ms").alias("ms_n"),
        exact_sum("bytes").alias("bytes_sum"),
        F.count("bytes").alias("bytes_n"),
    )


def _url_hits_from(cube: DataFrame, condition) -> DataFrame:
    return cube.where(condition).groupBy("url").agg(F.sum("requests").alias("hits"))


def report_from_cube(cube: DataFrame, kind: str) -> DataFrame:
    """One access report (failed, ajax, post, get, pv_average_time, data_usage) from :func:`access_cube`."""
    ok = F.col("ok")
    if kind == "failed":
        return _url_hits_from(cube, ~ok)
    if kind == "ajax":
        return _url_hits_from(cube, ok & F.col("url").rlike(AJAX_PATTERN))
    if kind == "post":
        return _url_hits_from(cube, ok & (F.col("method_class") == F.lit("POST")))
    if kind == "get":
        return _url_hits_from(cube, ok & (F.col("method_class") == F.lit("GET")))
    daily = cube.where(ok).groupBy("day", "url").agg(
        F.sum("requests").alias("views"),
        F.sum("ms_sum").alias("_ms_sum"),
        F.sum("ms_n").alias("_ms_n"),
        F.sum("bytes_sum").alias("_bytes"),
        F.sum("bytes_n").alias("_bytes_n"),
    )
    if kind == "pv_average_time":
        return daily.select("day", "url", "views", floor_mean("_ms_sum", "_ms_n").alias("avg_ms"))
    if kind == "data_usage":
        kb = F.when(F.col("_bytes_n") > F.lit(0), kilobytes(F.col("_bytes")))
        return daily.select("day", "url", kb.alias("kb"))
    raise ValueError(f"unknown report {kind!r}")


# ---- client and status health ---------------------------------------------------

def status_class(status: Column) -> Column:
    """``2xx``..``5xx`` for three-digit statuses 100-599, ``other`` for anything else."""
    return F.when(status.rlike(r"^[1-5][0-9]{2}$"), F.concat(F.substr(status, F.lit(1), F.lit(1)), F.lit("xx"))).otherwise(
        F.lit("other")
    )


def daily_status_classes(parsed: DataFrame) -> DataFrame:
    """Requests per day and status class: ``day, status_class, requests``."""
    return parsed.groupBy("day", status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def ip_error_rates(parsed: DataFrame) -> DataFrame:
    """Per client IP: requests, failed requests (status not ``200``), server errors (``5xx``) and the failed share."""
    status = F.col("status")
    agg = parsed.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status != F.lit(SUCCESS_STATUS)).alias("failed"),
        F.count_if(status.rlike(r"^5[0-9]{2}$")).alias("server_errors"),
    )
    return agg.withColumn("failed_share", F.col("failed") / F.col("requests"))


def url_host_hits(parsed: DataFrame) -> DataFrame:
    """Per host of absolute request URLs: requests and failed requests (status not ``200``)."""
    hosts = parsed.select(url_host("url").alias("host"), "status").where(F.col("host").isNotNull())
    return hosts.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != F.lit(SUCCESS_STATUS)).alias("failed"),
    )
