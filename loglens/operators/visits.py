"""How clients move through the service: their visits, and the links that lead them to missing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.tokens import token_at, token_count
from loglens.operators import parse
from loglens.operators.reports import SUCCESS_STATUS

NOT_FOUND_STATUS = "404"
# Position of the referring page among a line's tokens.
REFERER_TOKEN = 11
DAY_MICROS = 86_400_000_000


def client_sessions(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per client: requests less than ``gap_minutes`` after the one before belong together.

    One client may write a tenth of the log, so its requests are never
    ordered in one task.  They are first counted per instant and URL, then
    split into visits within each day.  Only one row per client and day goes
    into the window that joins a visit to the one it continues from the day
    before.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    counted = (
        parsed.where(F.col("ts").isNotNull())
        .groupBy("ip", F.floor(F.unix_micros("ts") / F.lit(DAY_MICROS)).alias("_date"), "ts", "url")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") != F.lit(SUCCESS_STATUS)).alias("failed"))
    )
    in_day = Window.partitionBy("ip", "_date").orderBy("ts")
    apart = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_day))
    # Rows of one instant are peers of the running sum and get the same number.
    runs = counted.withColumn("_starts", F.when(apart >= gap, 1).otherwise(0)).withColumn(
        "_run", F.sum("_starts").over(in_day))

    days = runs.groupBy("ip", "_date").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.max("_run").alias("_runs"))
    by_day = Window.partitionBy("ip").orderBy("_date")
    since_last = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_day))
    steps = F.when(since_last < gap, 0).otherwise(1) + F.lag("_runs", 1, 0).over(by_day)
    numbered = days.withColumn("_steps", steps).select("ip", "_date", F.sum("_steps").over(by_day).alias("_before"))

    per_url = runs.join(numbered, ["ip", "_date"]).groupBy("ip", (F.col("_before") + F.col("_run")).alias("_session"), "url").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"), F.sum("requests").alias("requests"), F.sum("failed").alias("failed"))
    return per_url.groupBy("ip", "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), F.sum("requests").alias("requests"),
        F.count("url").alias("urls"), F.sum("failed").alias("failed")).drop("_session")


def broken_link_sources(lines: DataFrame) -> DataFrame:
    """Referring pages of requests for missing URLs: ``referer, url, hits, clients``.

    Hits are counted per client first, so a page that one client keeps
    asking for is one row per task in the shuffle.
    """
    kept = lines.where(token_count("value") > F.lit(REFERER_TOKEN))
    tokens = F.col("_tokens")
    fields = parse.access_fields(tokens, "UTC")
    requests = parse.with_tokens(kept, [], REFERER_TOKEN + 1).select(
        F.replace(token_at(tokens, REFERER_TOKEN), F.lit('"'), F.lit("")).alias("referer"),
        *[fields[name].alias(name) for name in ("url", "ip", "status")])
    missing = requests.where((F.col("status") == F.lit(NOT_FOUND_STATUS)) & ~F.col("referer").isin("", "-"))
    per_client = missing.groupBy("referer", "url", "ip").agg(F.count(F.lit(1)).alias("hits"))
    return per_client.groupBy("referer", "url").agg(F.sum("hits").alias("hits"), F.count("ip").alias("clients"))
