"""Exact, reproducible sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PopulationTooSmall(ValueError):
    """Raised when fewer rows exist than the sample size asks for."""


def _content_id(cols: list[str]) -> list:
    """Two independent 64-bit hashes of a row's content: a 128-bit id for identical rows."""
    values = [F.col(c) for c in cols]
    return [F.xxhash64(F.lit(1), *values).alias("_h1"), F.xxhash64(F.lit(2), *values).alias("_h2")]


def sample_exact(rows: DataFrame, k: int, seed: int, columns: list[str] | None = None) -> DataFrame:
    """Exactly ``k`` rows drawn uniformly without replacement; the same for a seed whatever the partitioning.

    Identical rows are separate members of the population.  Each member is
    (content id, copy number), and its sort key is a 64-bit hash of the seed
    and the member, so the ``k`` smallest keys are a uniform k-subset.

    Only narrow values move through the shuffle: rows are reduced to their
    128-bit content id and counted per id (a partial aggregate, so copies
    meet map-side), members are ranked by key with a per-task top-k, and
    the chosen ids (at most ``k``) are joined back to the rows to fetch
    their content.
    """
    if k < 0:
        raise ValueError("k must be at least 0")
    cols = columns or rows.columns
    population = rows.count()
    if population < k:
        raise PopulationTooSmall(f"cannot draw {k} rows from {population}")
    ids = rows.select(*_content_id(cols))
    copies = ids.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_copies"))
    members = copies.select("_h1", "_h2", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    keyed = members.withColumn("_key", F.xxhash64(F.lit(seed), "_h1", "_h2", "_copy"))
    chosen = keyed.orderBy("_key", "_h1", "_h2", "_copy").limit(k)
    takes = chosen.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_take"))
    with_ids = rows.select(*cols, *_content_id(cols))
    matched = with_ids.join(takes, ["_h1", "_h2"], "inner")
    one_each = matched.groupBy("_h1", "_h2").agg(F.first(F.struct(*cols)).alias("_row"), F.first("_take").alias("_take"))
    repeated = one_each.select("_row", F.explode(F.sequence(F.lit(1), F.col("_take"))).alias("_n"))
    return repeated.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
