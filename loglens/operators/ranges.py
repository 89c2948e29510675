"""Which numbered records were seen, kept as ranges of numbers.

Records are numbered within a series: offsets within a topic partition, or
lines within a log file.  A job that gets records again remembers one range
per gap instead of every number.  Numbers are cut into fixed blocks, so no
task ever sorts a whole series; what crosses blocks is one row a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in a block.
BLOCK = 100_000


def _earlier_maximum(rows: DataFrame, series: list[str], place: str, value: str, block: int) -> DataFrame:
    """``rows`` with ``_reached``: the largest ``value`` at a smaller ``place`` of the series."""
    blocked = rows.withColumn("_block", F.floor(F.col(place) / F.lit(block)))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = blocked.groupBy(*series, "_block").agg(F.max(value).alias("_most")).select(
        *series, "_block", F.max("_most").over(before(*series, "_block")).alias("_prior"))
    inside = blocked.withColumn("_inside", F.max(value).over(before(*series, "_block", place)))
    return inside.join(earlier_blocks, [*series, "_block"]).withColumn(
        "_reached", F.greatest("_inside", "_prior")).drop("_block", "_inside", "_prior")


def _joined(ranges: DataFrame, series: list[str]) -> DataFrame:
    """Ranges that overlap or touch become one.  There is one row for each range, not for each number."""
    order = Window.partitionBy(*series).orderBy("from_offset", "to_offset")
    before = F.max("to_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("from_offset") <= before + 1, 0).otherwise(1)
    return (ranges.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
            .groupBy(*series, "_run").agg(F.min("from_offset").alias("from_offset"), F.max("to_offset").alias("to_offset")).drop("_run"))


def number_ranges(records: DataFrame, series: list[str], number: str, block: int = BLOCK) -> DataFrame:
    """The numbers of ``records`` as ranges ``from_offset`` to ``to_offset`` that don't cross blocks."""
    numbers = records.select(*series, F.col(number).alias("_n"), F.floor(F.col(number) / F.lit(block)).alias("_block")).distinct()
    # Within a run of successive numbers, number and position grow alike.
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*series, "_block").orderBy("_n"))
    return (numbers.withColumn("_run", run).groupBy(*series, "_block", "_run")
            .agg(F.min("_n").alias("from_offset"), F.max("_n").alias("to_offset")).drop("_block", "_run"))


def seen_with(seen: DataFrame, records: DataFrame, series: list[str], number: str, block: int = BLOCK) -> DataFrame:
    """``seen`` and the numbers of ``records``, in as few ranges as possible."""
    return _joined(seen.select(*series, "from_offset", "to_offset").unionByName(number_ranges(records, series, number, block)), series)


def unseen_records(records: DataFrame, seen: DataFrame, series: list[str], number: str, block: int = BLOCK) -> DataFrame:
    """Records outside the ranges already seen, each number once.

    Records may arrive in any order: one below those already seen is new as
    long as no range holds it.
    """
    # A range takes the place just before its first number.
    place = lambda n, after: 2 * F.col(n) + F.lit(after)
    none: Column = F.lit(None).cast("bigint")
    numbers = records.select(*series, number).distinct().select(*series, number, place(number, 1).alias("_place"), none.alias("_until"))
    marks = seen.select(*series, none.alias(number), place("from_offset", 0).alias("_place"), F.col("to_offset").alias("_until"))
    reached = _earlier_maximum(numbers.unionByName(marks), series, "_place", "_until", 2 * block)
    repeated = reached.where((F.col("_reached") >= F.col(number))).select(*series, number)
    return records.join(repeated, [*series, number], "left_anti").dropDuplicates([*series, number])
