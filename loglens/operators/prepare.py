"""Table preparation: missing values, format rules, canonical ids, amounts, times and expiry.

Each function takes a DataFrame and column names and is a single
projection or a single aggregation, so they chain into one stage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loglens.functions.numbers import AMOUNT_PARTS, AMOUNT_TEXT
from loglens.functions.text import blank_to_null, canonical_hex, full_match
from loglens.functions.times import instant_of_wall, parse_wall_clock, wall_clock

# Default format rules of the device terms table: column -> whole-string pattern.
DEFAULT_FORMAT_RULES = {
    "phone": r"\d{11}",
    "paid_time": r"\d{14}",
    "contact": r"[^@\s]+@[^@\s]+",
}

# Months a service term runs, by term type; any other type runs 12.
TERM_MONTHS = {1: 3, 2: 6}
DEFAULT_TERM_MONTHS = 12


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


# ---- missing values ------------------------------------------------------------

def clean_missing_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Blank strings (NULL or only characters up to U+0020) become NULL; other values stay untrimmed."""
    cols = columns if columns is not None else string_columns(df)
    return df.withColumns({c: blank_to_null(c) for c in cols})


def fill_missing_as_empty(df: DataFrame) -> DataFrame:
    """Every column as STRING with NULL as ``''``; integers print in plain decimal."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])


# ---- format rules --------------------------------------------------------------

def rule_failures(rules: dict[str, str]) -> Column:
    """ARRAY of the names of the rules a row fails; a NULL value passes."""
    failed = [F.when(F.col(c).isNotNull() & ~full_match(c, p), F.lit(c)) for c, p in rules.items()]
    return F.filter(F.array(*failed), lambda x: x.isNotNull())


def split_by_rules(df: DataFrame, rules: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``failed_rules``) for whole-string regex rules."""
    rules = rules or DEFAULT_FORMAT_RULES
    flagged = df.withColumn("failed_rules", rule_failures(rules))
    valid = flagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = flagged.where(F.size("failed_rules") > 0)
    return valid, rejected


def rule_counts(df: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """One row per rule: ``column_name, pattern, checked`` (non-NULL values) and ``failures``.

    All rules are counted in one aggregation, then unpivoted.
    """
    rules = rules or DEFAULT_FORMAT_RULES
    aggs = []
    for i, (c, p) in enumerate(rules.items()):
        aggs.append(F.count(F.col(c)).alias(f"checked_{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~full_match(c, p)).alias(f"failures_{i}"))
    wide = df.agg(*aggs)
    per_rule = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(p).alias("pattern"),
            F.col(f"checked_{i}").alias("checked"), F.col(f"failures_{i}").alias("failures"),
        )
        for i, (c, p) in enumerate(rules.items())
    ]
    return wide.select(F.inline(F.array(*per_rule)))


# ---- canonical ids ---------------------------------------------------------------

def normalize_hex_ids(df: DataFrame, column: str = "device_sn", out: str = "device_id") -> DataFrame:
    """Per canonical id: rows and distinct raw spellings; NULL ids form one row with 0 spellings."""
    keyed = df.select(canonical_hex(column).alias(out), F.col(column).alias("_raw"))
    per_spelling = keyed.groupBy(out, "_raw").agg(F.count(F.lit(1)).alias("_rows"))
    return per_spelling.groupBy(out).agg(
        F.sum("_rows").alias("terms"),
        F.count("_raw").alias("spellings"),
    )


# ---- text volume ---------------------------------------------------------------

def profile_text_bytes(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """UTF-8 bytes per (group, column): rows, total and largest; NULL counts as 0 bytes.

    One aggregation computes every column's sums side by side; the result
    is then unpivoted to one row per column.
    """
    sizes = {c: F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in columns}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs.append(F.sum(sizes[c]).cast("bigint").alias(f"total_{i}"))
        aggs.append(F.max(sizes[c]).cast("int").alias(f"max_{i}"))
    wide = df.groupBy(group).agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"total_{i}").alias("total_bytes"), F.col(f"max_{i}").alias("max_bytes")
        )
        for i, c in enumerate(columns)
    ]
    exploded = wide.select(group, "rows", F.inline(F.array(*per_column)))
    return exploded.select(group, "column_name", "rows", "total_bytes", "max_bytes")


# ---- amounts -------------------------------------------------------------------

def amount_value(text: Column | str) -> Column:
    """Amount rounded half away from zero to 2 decimals as DECIMAL(20,2), once and from the text; NULL for non-numbers."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast("decimal(38,2)").try_cast("decimal(20,2)"))


def _is_tie(text: Column) -> Column:
    """Whether a number is exactly halfway between two hundredths: its last digit other than 0 is a 5 in the third decimal."""
    whole, fraction, exponent = (F.regexp_extract(text, AMOUNT_PARTS, i) for i in (1, 2, 3))
    short_whole, short_fraction = (F.rtrim(part, F.lit("0")) for part in (whole, fraction))
    last, decimals = F.when(short_fraction == "", short_whole).otherwise(short_fraction), F.length(short_fraction)
    decimals = F.when(short_fraction == "", F.length(short_whole) - F.length(whole)).otherwise(decimals)
    return F.endswith(last, F.lit("5")) & (decimals - F.when(exponent == "", 0).otherwise(exponent.try_cast("int")) == 3)


def amount_display(text: Column | str) -> Column:
    """Amount rounded half to even, two decimals, no grouping; ``''`` where the amount is NULL.

    Only an exact tie rounds differently from :func:`amount_value`.
    """
    t = F.col(text) if isinstance(text, str) else text
    even = F.bround(t.try_cast("decimal(38,18)"), 2).try_cast("decimal(20,2)")
    return F.coalesce(F.when(_is_tie(t), even).otherwise(amount_value(t)).cast("string"), F.lit(""))


def standardize_amounts(df: DataFrame, column: str = "fee", key: str = "term_id") -> DataFrame:
    return df.select(key, column, amount_value(column).alias("amount"), amount_display(column).alias("display"))


# ---- timestamps ----------------------------------------------------------------

# Largest epoch millisecond a Spark timestamp holds, in the year 294247.
MAX_EPOCH_MS = (2 ** 63 - 1) // 1000


def instant_of_millis(millis: Column | str) -> Column:
    """Epoch milliseconds as an instant; NULL beyond what a timestamp holds instead of an overflow error."""
    m = F.col(millis) if isinstance(millis, str) else millis
    return F.when(F.abs(m) <= F.lit(MAX_EPOCH_MS), F.timestamp_millis(m))

def mixed_time_instant(text: Column | str, zone: str) -> Column:
    """Instant from ``yyyyMMddHHmmss`` or ``yyyy-MM-dd HH:mm:ss`` (wall clock in ``zone``) or 13-digit epoch ms."""
    t = F.col(text) if isinstance(text, str) else text
    compact = instant_of_wall(parse_wall_clock(t, "yyyyMMddHHmmss"), zone)
    dashed = instant_of_wall(parse_wall_clock(t, "yyyy-MM-dd HH:mm:ss"), zone)
    return (
        F.when(t.rlike(r"^[0-9]{14}\z"), compact)
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), dashed)
        .when(t.rlike(r"^[0-9]{13}\z"), F.timestamp_millis(t.try_cast("bigint")))
    )


def epoch_seconds_half_up(millis: Column) -> Column:
    """Epoch milliseconds to seconds, rounded half-up (1,500 ms is 2 s), in exact decimal."""
    return F.round(millis.cast("decimal(20,0)") / F.lit(Decimal(1000)).cast("decimal(4,0)"), 0).cast("bigint")


def month_start(ts: Column, zone: str) -> Column:
    """Midnight of the first day of ``ts``'s month in ``zone``, as an instant."""
    first_day = F.trunc(F.to_date(wall_clock(ts, zone)), "month")
    return instant_of_wall(first_day.cast("timestamp_ntz"), zone)


def normalize_timestamps(df: DataFrame, zone: str = "UTC", key: str = "term_id") -> DataFrame:
    """Conform ``paid_time`` text and ``start_ms`` epoch milliseconds to instants, epoch seconds and stamps."""
    paid_ts = mixed_time_instant("paid_time", zone)
    start_ts = instant_of_millis("start_ms")
    staged = df.select(key, paid_ts.alias("paid_ts"), start_ts.alias("start_ts"), "start_ms")
    return staged.select(
        key,
        "paid_ts",
        epoch_seconds_half_up(F.unix_millis("paid_ts")).alias("paid_epoch_s"),
        F.date_format(wall_clock("paid_ts", zone), "yyyyMMddHHmmss").alias("paid_compact"),
        "start_ts",
        epoch_seconds_half_up(F.col("start_ms")).alias("start_epoch_s"),
        month_start(F.col("start_ts"), zone).alias("month_start"),
    )


# ---- expiry --------------------------------------------------------------------

def term_months(term_type: Column | str) -> Column:
    t = F.col(term_type) if isinstance(term_type, str) else term_type
    expr = F.lit(DEFAULT_TERM_MONTHS)
    for type_code, months in sorted(TERM_MONTHS.items(), reverse=True):
        expr = F.when(t == F.lit(type_code), F.lit(months)).otherwise(expr)
    return expr


def expires_at(start_ts: Column, term_type: Column | str, zone: str) -> Column:
    """``start_ts`` plus the term's months on the wall clock of ``zone``; a day past month end clamps to it."""
    wall = wall_clock(start_ts, zone)
    return instant_of_wall(F.timestamp_add("MONTH", term_months(term_type), wall), zone)


def expiry_schedule(df: DataFrame, zone: str = "UTC", key: str = "term_id") -> DataFrame:
    start_ts = instant_of_millis("start_ms")
    staged = df.select(key, "term_type", start_ts.alias("start_ts"))
    return staged.select(key, "start_ts", expires_at(F.col("start_ts"), "term_type", zone).alias("expires_at"))


# ---- all rules together ----------------------------------------------------------

def conform_device_terms(df: DataFrame, zone: str = "UTC", rules: dict[str, str] | None = None) -> DataFrame:
    """Canonical id, amount, times, expiry and a validity flag per term row, in one projection."""
    rules = rules or DEFAULT_FORMAT_RULES
    cleaned = clean_missing_values(df, ["device_sn", "fee", "paid_time", "contact", "phone", "remark"])
    start_ts = instant_of_millis("start_ms")
    conformed = cleaned.select(
        "term_id",
        canonical_hex("device_sn").alias("device_id"),
        "term_type",
        amount_value("fee").alias("amount"),
        mixed_time_instant("paid_time", zone).alias("paid_ts"),
        start_ts.alias("start_ts"),
        expires_at(start_ts, "term_type", zone).alias("expires_at"),
        "contact",
        "phone",
        rule_failures(rules).alias("failed_rules"),
    )
    return conformed.withColumn("valid", F.size("failed_rules") == 0)
