"""How pages fare with their clients: what they open next, whether failures pass, and which pages became slower."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.reports import SUCCESS_STATUS

MINUTE_MICROS = 60_000_000
DAYS_BEFORE = 7


def page_flow(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Steps between pages: ``from_url, to_url, steps, clients, share``.

    A step leads from a successful request to the same client's next one, if
    that is less than ``gap_minutes`` later.  One client may write a tenth of
    the log, so its requests are put in order minute by minute; only the first
    and last request of each minute are then ordered per client, to link the
    minutes.  A file line counts once, however often it was shipped.
    """
    place = ["ts", "log_file", "line_no"]
    ok = parsed.where((F.col("status") == F.lit(SUCCESS_STATUS)) & F.col("ts").isNotNull())
    once = ok.select("ip", "url", *place).dropDuplicates(["log_file", "line_no"])
    minutes = once.withColumn("_minute", F.floor(F.unix_micros("ts") / F.lit(MINUTE_MICROS)))
    in_minute = Window.partitionBy("ip", "_minute").orderBy(*place)
    following = F.struct("ts", "url")
    ordered = minutes.withColumn("_next", F.lead(following).over(in_minute)).withColumn(
        "_first", F.row_number().over(in_minute) == 1)

    within = ordered.where(F.col("_next").isNotNull()).select("ip", "ts", "url", "_next")
    ends = ordered.where(F.col("_first") | F.col("_next").isNull())
    linked = ends.withColumn("_after", F.lead(following).over(Window.partitionBy("ip").orderBy(*place)))
    across = linked.where(F.col("_next").isNull() & F.col("_after").isNotNull()).select(
        "ip", "ts", "url", F.col("_after").alias("_next"))

    apart = F.unix_micros("_next.ts") - F.unix_micros("ts")
    steps = within.unionByName(across).where(apart < F.lit(gap_minutes * MINUTE_MICROS))
    per_client = steps.groupBy(F.col("url").alias("from_url"), F.col("_next.url").alias("to_url"), "ip").agg(
        F.count(F.lit(1)).alias("steps"))
    counts = per_client.groupBy("from_url", "to_url").agg(F.sum("steps").alias("steps"), F.count("ip").alias("clients"))
    return counts.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_url")))


def failed_request_recovery(parsed: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Per page with failures: ``url, failed, recovered, clients_left, mean_wait_s``.

    A failure recovered if its client got the page at the same instant or at
    most ``within_minutes`` later.  Requests are counted per client, page and
    second, and looked at in spans as long as the wait allowed.  A span also
    gets the first success of the next one, so no success in reach is missed
    and no client's whole history is put in order.
    """
    span = within_minutes * 60
    failed = F.col("status") != F.lit(SUCCESS_STATUS)
    # Request stamps have whole seconds.
    counted = parsed.where(F.col("ts").isNotNull()).groupBy("ip", "url", F.unix_seconds("ts").alias("_at")).agg(
        F.count_if(failed).alias("_failed"), F.max(~failed).alias("_got")).withColumn(
        "_span", F.floor(F.col("_at") / F.lit(span)))
    next_success = counted.where("_got").groupBy("ip", "url", (F.col("_span") - 1).alias("_span")).agg(
        F.min("_at").alias("_at")).select("ip", "url", "_at", F.lit(0).cast("bigint").alias("_failed"),
                                          F.lit(True).alias("_got"), "_span")
    backwards = Window.partitionBy("ip", "url", "_span").orderBy(F.col("_at").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    wait = F.min(F.when(F.col("_got"), F.col("_at"))).over(backwards) - F.col("_at")
    waits = counted.unionByName(next_success).withColumn("_wait", wait).where(F.col("_failed") > 0)

    recovered = F.coalesce(F.col("_wait") <= F.lit(span), F.lit(False))
    per_client = waits.groupBy("url", "ip").agg(
        F.sum("_failed").alias("_failed"), F.sum(F.when(recovered, F.col("_failed")).otherwise(0)).alias("_recovered"),
        F.sum(F.when(recovered, F.col("_failed") * F.col("_wait"))).alias("_waited"))
    return per_client.groupBy("url").agg(
        F.sum("_failed").alias("failed"), F.sum("_recovered").alias("recovered"),
        F.count_if(F.col("_recovered") < F.col("_failed")).alias("clients_left"),
        F.try_divide(F.sum("_waited"), F.sum("_recovered")).alias("mean_wait_s"))


def page_slowdowns(parsed: DataFrame) -> DataFrame:
    """Mean response time per day and page next to that of the seven days before.

    Returns ``day, url, requests, mean_ms, before_requests, before_ms, ratio``.
    The days before are added up from daily sums, so busy days weigh more and
    only one row per page and day is put in order.
    """
    timed = parsed.where((F.col("status") == F.lit(SUCCESS_STATUS)) & F.col("day").isNotNull() & F.col("process_ms").isNotNull())
    daily = timed.groupBy("day", "url").agg(F.count(F.lit(1)).alias("requests"), F.sum("process_ms").alias("_ms"))
    before = Window.partitionBy("url").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    compared = daily.select(
        "day", "url", "requests", (F.col("_ms") / F.col("requests")).alias("mean_ms"),
        F.coalesce(F.sum("requests").over(before), F.lit(0)).alias("before_requests"),
        (F.sum("_ms").over(before) / F.sum("requests").over(before)).alias("before_ms"))
    return compared.withColumn("ratio", F.try_divide("mean_ms", "before_ms"))
