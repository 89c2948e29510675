"""Who the clients are: automated ones told apart, and all of them made unrecognizable for outsiders."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BLOCK = 64


def automated_clients(parsed: DataFrame, min_requests: int = 50, min_share: float = 0.9) -> DataFrame:
    """Per client: ``ip, requests, urls, top_url, top_share, hours_of_day, automated``.

    People open many pages; a probe asks for the same one again and again.  A
    client is automated if it made at least ``min_requests`` requests and at
    least ``min_share`` of them were for one page.  ``hours_of_day`` tells in
    how many of the day's 24 UTC hours it was ever seen, to check a verdict by.
    """
    hour = F.pmod(F.floor(F.unix_seconds("ts") / F.lit(3600)), F.lit(24)).cast("int")
    per_url = parsed.groupBy("ip", "url").agg(
        F.count(F.lit(1)).alias("_n"), F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("_hours"))
    # Of the pages a client asked for most, the first by name.
    top = F.min(F.struct((-F.col("_n")).alias("less"), "url"))
    clients = per_url.groupBy("ip").agg(
        F.sum("_n").alias("requests"), F.count(F.lit(1)).alias("urls"), top.alias("_top"), F.bit_or("_hours").alias("_hours"))
    rated = clients.select(
        "ip", "requests", "urls", F.col("_top.url").alias("top_url"), (-F.col("_top.less") / F.col("requests")).alias("top_share"),
        F.coalesce(F.bit_count("_hours"), F.lit(0)).alias("hours_of_day"))
    return rated.withColumn("automated", (F.col("requests") >= F.lit(min_requests)) & (F.col("top_share") >= F.lit(min_share)))


def without_automated(parsed: DataFrame, clients: DataFrame) -> DataFrame:
    """The requests of people: those of clients that :func:`automated_clients` did not mark."""
    return parsed.join(clients.where("automated").select("ip"), "ip", "left_anti").select(*parsed.columns)


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``text`` under ``secret`` as lower-case hex, from built-in functions."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def shareable_requests(parsed: DataFrame, secret: str) -> DataFrame:
    """Requests without what identifies people: no query text, no user names, a stand-in for the client.

    A client has the same stand-in in every run with the same ``secret``, and
    nobody can compute it without.  The secret is part of the query plan, so
    keep plans and event logs of this job inside.  Lines whose method or status
    look shifted are withheld, as any field of theirs could reveal something.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    whole = F.col("method").rlike(r"\A[A-Za-z]+\z") & F.col("status").rlike(r"\A[0-9]{3}\z")
    return parsed.where(whole).select(
        "log_file", "line_no", keyed_digest(F.col("ip"), secret).alias("client"), "ts", "method",
        F.substring_index("url", "?", 1).alias("path"), "status", "bytes", "process_ms").dropDuplicates(["log_file", "line_no"])
