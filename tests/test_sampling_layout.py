"""Sampling, host layout, top-k and row numbering on made-up rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.operators import layout, parse
from loglens.operators.sampling import PopulationTooSmall, sample_exact
from tests.conftest import lines_df


def _population(spark):
    # Rows 3 and 4 are identical copies: two members of the population.
    rows = [("f", i, f"v{i}") for i in range(1, 41)] + [("f", 3, "v3")]
    return spark.createDataFrame(rows, "log_file STRING, line_no BIGINT, value STRING")


def test_exactly_k_and_reproducible(spark):
    pop = _population(spark)
    a = sorted(map(tuple, sample_exact(pop, 7, seed=11).collect()))
    b = sorted(map(tuple, sample_exact(pop.repartition(5), 7, seed=11).collect()))
    assert len(a) == 7 and a == b
    members = Counter(map(tuple, pop.collect()))
    assert not (Counter(a) - members)


def test_whole_population_and_zero(spark):
    pop = _population(spark)
    assert Counter(map(tuple, sample_exact(pop, 41, seed=1).collect())) == Counter(map(tuple, pop.collect()))
    assert sample_exact(pop, 0, seed=1).count() == 0


def test_too_few_rows_fails(spark):
    with pytest.raises(PopulationTooSmall):
        sample_exact(_population(spark), 42, seed=1)


def test_roughly_uniform(spark):
    pop = spark.range(10).select(F.col("id").alias("x"))
    hits = Counter()
    for seed in range(60):
        hits.update(r.x for r in sample_exact(pop, 3, seed).collect())
    assert sum(hits.values()) == 180
    assert min(hits.values()) >= 6 and max(hits.values()) <= 34


def test_host_layout(spark):
    lines = [f'h - - [02/May/2017:02:49:39 +0000] "GET http://h{i % 5}.test/x{i} HTTP/1.1" 200 1 0.1' for i in range(60)]
    lines += [f'h - - [02/May/2017:02:49:39 +0000] "GET /rel{i} HTTP/1.1" 200 1 0.1' for i in range(20)]
    parsed = parse.parse_access_log(lines_df(spark, lines))
    laid = layout.partition_by_host(parsed, 4)
    assert laid.rdd.getNumPartitions() == 4
    placed = {r.host: (r.rows, r.partitions) for r in layout.host_placement(laid).collect()}
    assert placed == {f"h{i}.test": (12, 1) for i in range(5)}


def test_top_k_per_group_matches_brute_force(spark):
    from loglens.operators.reports import top_k_per_group

    rows = [(d, f"u{i:03d}", (i * 37 + d * 11) % 17) for d in range(3) for i in range(200)]
    rows.append((None, "x", 99))
    df = spark.createDataFrame(rows, "day INT, url STRING, hits BIGINT")
    got = sorted((r.day if r.day is not None else -1, r.rank, r.url, r.hits)
                 for r in top_k_per_group(df, "day", "url", "hits", 5, buckets=7).collect())
    expected = []
    for d in [None, 0, 1, 2]:
        group = sorted((r for r in rows if r[0] == d), key=lambda r: (-r[2], r[1]))[:5]
        expected += [(d if d is not None else -1, i + 1, u, h) for i, (_, u, h) in enumerate(group)]
    assert got == sorted(expected)
