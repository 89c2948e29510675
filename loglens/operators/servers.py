"""What the servers report: their traffic by the hour, and the messages of their error logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import instant_of_wall, parse_wall_clock
from loglens.operators.logfiles import file_name, server_host

HOUR_SECONDS = 3600
# yyyy/MM/dd HH:mm:ss [level] process: *number message, client: address, and more after a comma.
ERROR_LINE = (r"(?s)\A([0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \[([^\]]*)\] [^ ]+: \*[0-9]+ "
              r"(.*?), client: ([^,]*)(?:,.*)?\z")


def _epoch(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def _median_of_others(days: Column, place: Column) -> Column:
    """Median of ``requests`` over the sorted array ``days`` without the element at ``place``; NULL if no other is left."""
    others = F.size(days) - 1

    def other(k: Column) -> Column:
        return F.get(days, F.when(k < place, k).otherwise(k + 1))["requests"]

    middle = (other(F.floor((others - 1) / 2).cast("int")) + other(F.floor(others / 2).cast("int"))) / 2
    return F.when(others > 0, middle)


def server_traffic_baseline(parsed: DataFrame, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """Requests per server and UTC hour next to the usual number: ``server, hour_start, requests, usual``.

    ``usual`` is the median of the same hour on all other days of the range.
    Every hour of the range has a row for every server that wrote in it, so an
    outage shows as 0.  Lines are counted before anything is grouped by server;
    after that a group holds one number per day.
    """
    first, end = _epoch(from_day), _epoch(to_day + dt.timedelta(days=1))
    at = F.unix_seconds("ts")
    once = parsed.where((at >= F.lit(first)) & (at < F.lit(end))).select("log_file", "line_no", "ts").dropDuplicates(
        ["log_file", "line_no"])
    hour = F.floor(at / F.lit(HOUR_SECONDS)) * F.lit(HOUR_SECONDS)
    counts = once.groupBy(server_host().alias("server"), hour.alias("_hour")).agg(F.count(F.lit(1)).alias("requests"))
    hours = F.sequence(F.lit(first).cast("bigint"), F.lit(end - HOUR_SECONDS).cast("bigint"), F.lit(HOUR_SECONDS).cast("bigint"))
    silent = counts.select("server").distinct().select("server", F.explode(hours).alias("_hour"), F.lit(0).cast("bigint").alias("requests"))
    full = counts.unionByName(silent).groupBy("server", "_hour").agg(F.sum("requests").alias("requests"))

    by_time = full.groupBy("server", F.pmod("_hour", F.lit(86_400)).alias("_time")).agg(
        F.sort_array(F.collect_list(F.struct("requests", "_hour"))).alias("_days"))
    days = F.col("_days")
    rows = F.transform(days, lambda day, i: F.struct(
        F.timestamp_seconds(day["_hour"]).alias("hour_start"), day["requests"].alias("requests"),
        _median_of_others(days, i).alias("usual")))
    return by_time.select("server", F.inline(rows))


def error_lines(lines: DataFrame) -> DataFrame:
    """Lines of error log files, each once, with ``level, message, client, seen_at``; those are NULL on malformed lines."""
    once = lines.where(file_name().startswith("error.log")).dropDuplicates(["log_file", "line_no"])

    def part(group: int) -> Column:
        return F.regexp_extract("value", ERROR_LINE, group)

    stamp = F.when(F.col("value").rlike(ERROR_LINE), instant_of_wall(parse_wall_clock(part(1), "yyyy/MM/dd HH:mm:ss"), "UTC"))
    timed = once.select("log_file", "line_no", "value", stamp.alias("seen_at"))
    known = F.col("seen_at").isNotNull()
    return timed.select("*", *[F.when(known, part(group)).alias(name) for group, name in ((2, "level"), (3, "message"), (4, "client"))])


def error_report(errors: DataFrame) -> DataFrame:
    """Per level and message of well-formed :func:`error_lines`: count, clients, servers and the time span."""
    counted = errors.where(F.col("seen_at").isNotNull()).groupBy("level", "message", "client", server_host().alias("_server")).agg(
        F.count(F.lit(1)).alias("errors"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    return counted.groupBy("level", "message").agg(
        F.sum("errors").alias("errors"), F.count_distinct("client").alias("clients"), F.count_distinct("_server").alias("servers"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
