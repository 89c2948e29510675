"""Per-file views of a line table: copies, inventory, parse quality, grep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import request_instant
from loglens.functions.tokens import token_array, token_at, token_count
from loglens.operators.layout import by_file_line, line_partitions
from loglens.operators.parse import ACCESS_FIELDS_READ, MIN_ACCESS_TOKENS, access_fields

# Root folder of the edge servers' logs: <root><host>/<kind>.log.<yyyy-MM-dd-HH>.
DEFAULT_LOG_ROOT = "/data/accesslog/"


def dedup_shipped_lines(lines: DataFrame) -> DataFrame:
    """One row per (log_file, line_no) with its value and the number of copies shipped.

    Copies of a line are identical, so one hash aggregation keyed by all three
    columns does.  Lines are dealt out first: few are copies, so a partial
    aggregate in the tasks that read them would hold nearly every line in memory.
    """
    return by_file_line(lines, line_partitions(lines)).groupBy("log_file", "line_no", "value").agg(F.count(F.lit(1)).alias("copies"))


def file_name(log_file: str = "log_file"):
    return F.regexp_extract(F.col(log_file), r"([^/]*)$", 1)


def server_host(log_root: str = DEFAULT_LOG_ROOT):
    """Host that wrote ``log_file``: the folder below ``log_root``; NULL for files elsewhere."""
    root = log_root.rstrip("/") + "/"
    return F.when(
        F.startswith(F.col("log_file"), F.lit(root)),
        F.regexp_extract(F.substr(F.col("log_file"), F.lit(len(root) + 1)), r"^([^/]*)", 1),
    )


def log_file_inventory(lines: DataFrame, log_root: str = DEFAULT_LOG_ROOT) -> DataFrame:
    """Host, kind, line count, byte volume and request-time span of each log file.

    Times are parsed only on lines long enough to be access records; the
    file's ``min_ts`` earlier than its hour shows late lines.
    """
    tokens = token_array("value", ACCESS_FIELDS_READ)
    stamp = request_instant(
        F.replace(token_at(tokens, 3), F.lit("["), F.lit("")),
        F.replace(token_at(tokens, 4), F.lit("]"), F.lit("")),
    )
    ts = F.when(token_count("value") >= F.lit(MIN_ACCESS_TOKENS), stamp)
    rows = lines.select("log_file", "line_no", F.octet_length("value").alias("_bytes"), ts.alias("_ts"))
    per_file = rows.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("max_line_no"),
        F.sum("_bytes").cast("bigint").alias("text_bytes"),
        F.min("_ts").alias("min_ts"),
        F.max("_ts").alias("max_ts"),
    )
    name = file_name()
    kind = F.when(name.startswith("access"), F.lit("access")).when(name.startswith("error"), F.lit("error"))
    return per_file.select(
        "log_file", server_host(log_root).alias("host"), kind.alias("kind"), "lines", "max_line_no", "text_bytes", "min_ts", "max_ts"
    )


def parse_error_summary(lines: DataFrame) -> DataFrame:
    """Per log file: lines, lines too short to parse, and kept lines by which field failed.

    One scan and one aggregation: each line is flagged in a single
    projection and the flags are counted per file.
    """
    long_enough = token_count("value") >= F.lit(MIN_ACCESS_TOKENS)
    fields = access_fields(token_array("value", ACCESS_FIELDS_READ), "UTC")
    flagged = lines.select(
        "log_file",
        long_enough.alias("_kept"),
        fields["ts"].isNull().alias("_bad_time"),
        fields["bytes"].isNull().alias("_bad_bytes"),
        fields["process_ms"].isNull().alias("_no_latency"),
    )
    kept = F.col("_kept")
    return flagged.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~kept).alias("short_lines"),
        F.count_if(kept & F.col("_bad_time")).alias("bad_time"),
        F.count_if(kept & F.col("_bad_bytes")).alias("bad_bytes"),
        F.count_if(kept & F.col("_no_latency")).alias("no_latency"),
        F.count_if(kept & ~F.col("_bad_time") & ~F.col("_bad_bytes") & ~F.col("_no_latency")).alias("clean"),
    )


def grep_logs(lines: DataFrame, file_match: str, pattern: str = r".*\[error\].*") -> DataFrame:
    """Lines of files whose name contains ``file_match`` and whose trimmed text matches ``pattern`` in full.

    Trimming removes characters up to U+0020 at both ends.  The pattern is
    anchored with ``\\A(?:...)\\z`` so a trailing newline is not an end.  The
    name test is a plain substring test, evaluated before the regex.
    """
    trimmed = F.regexp_replace(F.col("value"), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    anchored = f"\\A(?:{pattern})\\z"
    chosen = lines.where(F.contains(file_name(), F.lit(file_match)))
    return chosen.where(trimmed.rlike(anchored)).select(*[c for c in ("log_file", "line_no", "value") if c in lines.columns])
