"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the component being its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones.  Links become stars
    around the smallest nodes in a number of rounds that grows with the
    logarithm of the graph.  Each round is written to the shared work folder,
    so a lost executor costs no earlier round.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def hand_over(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` has each link once as ``a > b``."""
        flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        around = edges.unionByName(flipped) if larger else edges
        smallest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = (flipped if larger else edges).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger:
            moved = moved.unionByName(smallest.select("a", F.col("low").alias("b")))
        return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    mark, number = None, 0
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark, number = found, number + 1
        edges = written(hand_over(hand_over(edges, larger=True), larger=False), str(number))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
