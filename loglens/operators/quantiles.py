"""Latency percentiles per URL."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.reports import successful

DEFAULT_QUANTILES = (0.5, 0.95, 0.99)


def _label(q: float) -> str:
    return (f"p{Decimal(str(q)) * 100:f}".rstrip("0").rstrip(".") + "_ms").replace(".", "_")


def _latency_rows(parsed: DataFrame) -> DataFrame:
    return successful(parsed).where(F.col("process_ms").isNotNull()).select("url", "process_ms")


def url_latency_quantiles(parsed: DataFrame, quantiles: tuple[float, ...] = DEFAULT_QUANTILES) -> DataFrame:
    """Exact nearest-rank percentiles of ``process_ms`` per URL: the smallest v with count(<= v) >= q * n.

    Rows are first reduced to (url, latency value, count), a partial
    aggregate that collapses a hot URL to its distinct latency values.  The
    running count per URL is then a window over those few rows, so no task
    ever sorts a URL's raw requests.  Target ranks use exact decimal
    arithmetic (``ceil(0.95 * n)``).
    """
    values = _latency_rows(parsed).groupBy("url", "process_ms").agg(F.count(F.lit(1)).alias("_c"))
    by_url = Window.partitionBy("url")
    running = Window.partitionBy("url").orderBy("process_ms").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.select(
        "url", "process_ms",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(by_url).alias("_n"),
    )
    picks = [
        F.min(
            F.when(F.col("_cum") >= F.ceil(F.lit(Decimal(str(q))) * F.col("_n")), F.col("process_ms"))
        ).alias(_label(q))
        for q in quantiles
    ]
    return ranked.groupBy("url").agg(F.max("_n").cast("bigint").alias("requests"), *picks)


def approx_url_latency_quantiles(
    parsed: DataFrame, quantiles: tuple[float, ...] = DEFAULT_QUANTILES, accuracy: int = 1_000
) -> DataFrame:
    """Greenwald-Khanna percentiles per URL with rank error at most ``requests / accuracy``.

    ``percentile_approx`` keeps a bounded summary per group and merges
    summaries map-side, so it needs neither a sort nor all of a URL's
    values in one place.  The default accuracy (0.1% of the ranks) is ten
    times tighter than a 1% allowance while keeping each URL's summary
    small, which matters when there are millions of URLs.
    """
    rows = _latency_rows(parsed)
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("process_ms", qs, accuracy).alias("_q"),
    )
    return agg.select(
        "url", "requests",
        *[F.col("_q")[i].cast("bigint").alias(_label(q)) for i, q in enumerate(quantiles)],
    )
