"""Jobs that watch the service: its pages, servers, clients and devices over time."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import clients, history, pages, servers
from loglens.operators.parse import parse_access_log
from loglens.session import new_work_dir
from loglens.sources.tables import access_log, read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_access_log(access_log(spark, tables_dir))


def page_flow(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Which page clients open next after each page, to see how they move through the console."""
    return pages.page_flow(_parsed(spark, tables_dir), gap_minutes)


def failed_request_recovery(spark: SparkSession, tables_dir: str, within_minutes: int = 10) -> DataFrame:
    """How many clients got a failed page soon after, to tell lasting faults from passing ones."""
    return pages.failed_request_recovery(_parsed(spark, tables_dir), within_minutes)


def page_slowdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's response time per UTC day against its previous seven days."""
    return pages.page_slowdowns(_parsed(spark, tables_dir))


def server_traffic_baseline(spark: SparkSession, tables_dir: str, from_day: dt.date = dt.date(2017, 5, 1),
                            to_day: dt.date = dt.date(2017, 5, 31)) -> DataFrame:
    """Requests per server and hour next to what is usual at that time of day, to spot outages and surges."""
    return servers.server_traffic_baseline(_parsed(spark, tables_dir), from_day, to_day)


def error_log_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What goes wrong on the servers, by message of their error logs.

    The lines are read and taken apart once, into ``<out>/errors``; malformed
    ones go to ``<out>/quarantine`` with their place and text.
    """
    out = out_dir or new_work_dir(spark, "error-log")
    servers.error_lines(access_log(spark, tables_dir)).write.parquet(f"{out}/errors")
    errors = spark.read.parquet(f"{out}/errors")
    errors.where(F.col("seen_at").isNull()).select("log_file", "line_no", "value").write.parquet(f"{out}/quarantine")
    return servers.error_report(errors)


def automated_clients(spark: SparkSession, tables_dir: str, min_requests: int = 50, min_share: float = 0.9) -> DataFrame:
    """Clients with the signs of a program, such as a health probe, so that reports can leave them out."""
    return clients.automated_clients(_parsed(spark, tables_dir), min_requests, min_share)


def shareable_requests(spark: SparkSession, tables_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the request log for outsiders to ``<out>/shared``, and return it.

    Without a ``secret`` a new one is drawn, so clients can't be followed from
    one copy to the next.
    """
    out = out_dir or new_work_dir(spark, "shareable")
    clients.shareable_requests(_parsed(spark, tables_dir), secret or secrets.token_hex(32)).write.parquet(f"{out}/shared")
    return spark.read.parquet(f"{out}/shared")


def devices_in_service(spark: SparkSession, tables_dir: str, from_day: dt.date = dt.date(2017, 1, 1),
                       to_day: dt.date = dt.date(2017, 12, 31)) -> DataFrame:
    """Devices with a running service term on each day, and how many gained or lost theirs."""
    return history.devices_in_service(read_table(spark, tables_dir, "device_terms"), from_day, to_day)


def snapshot_changes(spark: SparkSession, tables_dir: str, batch_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the published word counts as changes, and one batch's counts (by default the newest's) rebuilt from them.

    The changes are in ``<out>/changes`` and returned; the counts are in ``<out>/rebuilt``.
    """
    out = out_dir or new_work_dir(spark, "snapshot-changes")
    history.snapshot_changes(read_table(spark, tables_dir, "count_snapshots")).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    chosen = changes.agg(F.max("batch_id")).first()[0] if batch_id is None else batch_id
    history.counts_as_of(changes, chosen).write.parquet(f"{out}/rebuilt")
    return changes
