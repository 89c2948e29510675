"""From raw log lines to typed request rows.

Input is a line table with ``log_file, line_no, value`` (``line_no`` may be
absent for text scans).  All functions are narrow transformations: they
add no shuffle, and Catalyst prunes every derived column a report does not
use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.numbers import INTEGER_TEXT, byte_count, seconds_to_ms
from loglens.functions.times import local_date, request_instant
from loglens.functions.tokens import token_array, token_at, token_count
from loglens.functions.urls import normalize_url

# Fewest tokens a line needs to be read as an access record.
MIN_ACCESS_TOKENS = 10
# Fewest tokens of the long lines the raw IP and word counts use.
MIN_LONG_LINE_TOKENS = 23

PARSED_COLUMNS = [
    "log_file", "line_no", "ip", "request_time", "zone", "ts", "day", "method",
    "url", "protocol", "status", "bytes", "process_ms", "parse_error",
]


def _id_columns(lines: DataFrame) -> list[str]:
    return [c for c in ("log_file", "line_no") if c in lines.columns]


# Access records read tokens 0 to 10; server records tokens 0 to 8.
ACCESS_FIELDS_READ = 11
SERVER_FIELDS_READ = 9


def with_tokens(lines: DataFrame, keep: list[str], leading: int | None = None) -> DataFrame:
    """``keep`` columns plus ``_tokens``, the line split once (only its ``leading`` tokens when given).

    The split is produced by a one-row generator rather than a projection.
    Catalyst pushes a filter on a derived field (status, URL) below the
    projections that define it by inlining their expressions; without this
    step every field a filter touches would split the line again.  A filter
    cannot move below a generator that produces the column it reads, so
    each line is split exactly once, while fields no report uses are still
    pruned.
    """
    return lines.select(*keep, F.explode(F.array(token_array("value", leading))).alias("_tokens"))


def lines_with_min_tokens(lines: DataFrame, min_tokens: int = MIN_ACCESS_TOKENS) -> DataFrame:
    """Lines with at least ``min_tokens`` space-separated tokens, with their token count."""
    counted = lines.withColumn("tokens", token_count("value"))
    return counted.where(F.col("tokens") >= F.lit(min_tokens))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``log_file, line_no, pos, word``."""
    ids = _id_columns(lines)
    return lines.select(*ids, F.posexplode(token_array("value")).alias("pos", "word"))


def access_fields(tokens: Column, report_tz: str) -> dict[str, Column]:
    """Typed access-record fields as expressions over a token array."""
    request_time = F.replace(token_at(tokens, 3), F.lit("["), F.lit(""))
    zone = F.replace(token_at(tokens, 4), F.lit("]"), F.lit(""))
    ts = request_instant(request_time, zone)
    return {
        "ip": token_at(tokens, 0),
        "request_time": request_time,
        "zone": zone,
        "ts": ts,
        "day": local_date(ts, report_tz),
        "method": F.replace(token_at(tokens, 5), F.lit('"'), F.lit("")),
        "url": normalize_url(token_at(tokens, 6)),
        "protocol": F.replace(token_at(tokens, 7), F.lit('"'), F.lit("")),
        "status": token_at(tokens, 8),
        "bytes": byte_count(token_at(tokens, 9)),
        "process_ms": seconds_to_ms(token_at(tokens, 10)),
    }


def parse_error_note(ts: Column, bytes_: Column, process_ms: Column) -> Column:
    """Comma-separated names of the fields that did not parse; NULL on a clean row."""
    note = F.concat_ws(
        ",",
        F.when(ts.isNull(), F.lit("bad_time")),
        F.when(bytes_.isNull(), F.lit("bad_bytes")),
        F.when(process_ms.isNull(), F.lit("no_latency")),
    )
    return F.when(ts.isNull() | bytes_.isNull() | process_ms.isNull(), note)


def parse_access_log(lines: DataFrame, report_tz: str = "UTC") -> DataFrame:
    """Typed request rows from raw lines; lines under 10 tokens are dropped.

    Fields that do not parse become NULL and are named in ``parse_error``
    instead of failing the job:

    * ``ts``: token 3 less ``[`` and token 4 less ``]`` read as
      ``dd/MMM/yyyy:HH:mm:ss ±hhmm``; ``day`` is its date in ``report_tz``.
    * ``bytes``: ``-`` is 0, otherwise a decimal integer.
    * ``process_ms``: token 10, seconds, times 1000 in double precision and
      truncated.
    * ``url``: token 6 with cache-buster parameters removed.

    The length filter counts spaces instead of splitting, so only kept lines
    are split, once.
    """
    ids = _id_columns(lines)
    kept = lines.where(token_count("value") >= F.lit(MIN_ACCESS_TOKENS))
    tokenized = with_tokens(kept, ids, ACCESS_FIELDS_READ)
    fields = access_fields(F.col("_tokens"), report_tz)
    typed = tokenized.select(*ids, *[expr.alias(name) for name, expr in fields.items()])
    return typed.withColumn(
        "parse_error", parse_error_note(F.col("ts"), F.col("bytes"), F.col("process_ms"))
    )


def parse_all_lines(lines: DataFrame, report_tz: str = "UTC") -> DataFrame:
    """Every line, parsed when it has at least 10 tokens; ``short`` marks the others, whose fields are NULL.

    Lets one scan feed both the parsed reports and a count of all lines.
    """
    ids = _id_columns(lines)
    flagged = lines.withColumn("short", token_count("value") < F.lit(MIN_ACCESS_TOKENS))
    tokenized = with_tokens(flagged, [*ids, "short"], ACCESS_FIELDS_READ)
    fields = access_fields(F.col("_tokens"), report_tz)
    kept = ~F.col("short")
    typed = tokenized.select(*ids, "short", *[F.when(kept, expr).alias(name) for name, expr in fields.items()])
    note = parse_error_note(F.col("ts"), F.col("bytes"), F.col("process_ms"))
    return typed.withColumn("parse_error", F.when(kept, note))


def request_day(lines: DataFrame, report_tz: str = "UTC") -> DataFrame:
    """Instant and report day of each line with at least 10 tokens."""
    parsed = parse_access_log(lines, report_tz)
    return parsed.select(*_id_columns(lines), "request_time", "zone", "ts", "day")


def parse_server_log(lines: DataFrame) -> DataFrame:
    """Server records ``ip, log_time, is_valid`` from lines with at least 9 tokens.

    ``log_time`` is token 3 without its first character.  ``is_valid`` is
    true when token 8 is empty or a signed decimal integer that fits 32
    bits, so every status that can be read is accepted; no stricter status
    rule is assumed.
    """
    ids = _id_columns(lines)
    kept = lines.where(token_count("value") >= F.lit(SERVER_FIELDS_READ))
    tokenized = with_tokens(kept, ids, SERVER_FIELDS_READ)
    status = token_at(F.col("_tokens"), 8)
    is_int = status.rlike(INTEGER_TEXT) & status.try_cast("int").isNotNull()
    return tokenized.select(
        *ids,
        token_at(F.col("_tokens"), 0).alias("ip"),
        F.substr(token_at(F.col("_tokens"), 3), F.lit(2)).alias("log_time"),
        ((status == F.lit("")) | is_int).alias("is_valid"),
    )
