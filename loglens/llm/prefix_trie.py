"""The trie of conversation prefixes: which openings conversations share, and what caching them would save.

A node is a distinct sequence of first turns.  Most of them are in a single
conversation, and they need no comparison:

1. Every prefix gets a 128-bit digest, from running sums over its turns.
2. A count-min sketch of the digests never counts too low.  Where it says one,
   a single conversation has the prefix, and its node is written where it is.
3. Only prefixes that may be shared are shuffled and grouped by digest.

Below a node, every leaf and every saving is counted once: at the smallest
conversation that has it.  So sums over subtrees are sums along conversations,
added up by node, and no step runs level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.text_arrays import mix
from loglens.session import new_work_dir

SKETCH_ROWS = 3
#: Cells in a row of the sketch, as powers of two: 8 a prefix within these limits.  With more prefixes than the largest
#: sketch can tell apart, more of them are shuffled, and results stay the same.
LEAST_WIDTH, LARGEST_WIDTH = 16, 24
#: Cells that are added up in one task.
SKETCH_BLOCK = 1 << 16

_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _cells(keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
    for row in range(SKETCH_ROWS):
        yield (mix(keys.view(np.uint64) + np.uint64(row + 1)) >> np.uint64(64 - width)).astype(np.int64)


def _partial_sketch(width: int):
    """This task's counts, up to 2, by block of cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((SKETCH_ROWS, 1 << width), np.uint8)
        for batch in batches:
            for row, cells in enumerate(_cells(batch.column("node").to_numpy(), width)):
                found, n = np.unique(cells, return_counts=True)
                table[row, found] = np.minimum(table[row, found] + np.minimum(n, 2), 2)
        blocks = table.reshape(-1, SKETCH_BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())], ["block", "counts"])
    return run


def _add_counts(key: tuple, table: pa.Table) -> pa.Table:
    total = np.zeros(SKETCH_BLOCK, np.uint8)
    for counts in table.column("counts"):
        total = np.minimum(total + np.frombuffer(counts.as_buffer(), np.uint8), 2)
    return pa.table({"block": [key[0].as_py()], "counts": pa.array([total.tobytes()], pa.binary())})


def count_min_sketch(prefixes: DataFrame) -> np.ndarray:
    """Counts of the values of column ``node``, up to 2, that are never too low."""
    n = prefixes.count()
    width = min(max((8 * n).bit_length(), LEAST_WIDTH), LARGEST_WIDTH)
    partial = prefixes.select("node").mapInArrow(_partial_sketch(width), "block long, counts binary")
    table = np.zeros((SKETCH_ROWS << width) // SKETCH_BLOCK * SKETCH_BLOCK, np.uint8).reshape(-1, SKETCH_BLOCK)
    # At most SKETCH_ROWS << LARGEST_WIDTH bytes.
    for row in partial.groupBy("block").applyInArrow(_add_counts, "block long, counts binary").toLocalIterator():
        table[row.block] = np.frombuffer(row.counts, np.uint8)
    return table.reshape(SKETCH_ROWS, -1)


def proves_single(sketch: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the sketch counts each key once at most."""
    width = sketch.shape[1].bit_length() - 1
    return np.minimum.reduce([sketch[row, cells] for row, cells in enumerate(_cells(keys, width))]) <= 1


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn, standing for the prefix that ends there.

    ``node, node_2`` is its digest, and ``before``, ``after`` and ``whole`` are
    the (first halves of the) digests of the prefixes one turn shorter and
    longer and of the whole conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit("2"), role, text).alias("h_2"),
        F.octet_length(text).cast("long").alias("bytes"))
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy(F.col("turn").asc_nulls_first(), "h", "h_2")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    # Exclusive or of the turns' hashes, each mixed with its place.
    summed = placed.select(
        "conv_id", "depth", "bytes", F.bit_xor(F.xxhash64("depth", "h")).over(conversation.orderBy("depth")).alias("node"),
        F.bit_xor(F.xxhash64("depth", "h_2")).over(conversation.orderBy("depth")).alias("node_2"))
    none = F.lit(0).cast("long")
    near = lambda f, c: F.coalesce(f(c).over(conversation.orderBy("depth")), none)
    return summed.select(
        "*", F.count("*").over(conversation).alias("n_turns"), near(F.lag, "node").alias("before"), near(F.lag, "node_2").alias("before_2"),
        near(F.lead, "node").alias("after"), F.max_by("node", "depth").over(conversation).alias("whole"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids, comma-joined as far as they lie in one batch."""
    for batch in batches:
        node, node_2, ids = (batch.column(c).to_numpy() for c in ("node", "node_2", "conv_id"))
        starts = np.flatnonzero((np.diff(node, prepend=~node[:1]) != 0) | (np.diff(node_2, prepend=~node_2[:1]) != 0))
        ends = np.append(starts[1:], len(ids))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c[starts]) for c in (node, node_2, ids)), pa.array([",".join(map(str, ids[i:j].tolist())) for i, j in zip(starts, ends)], pa.string())],
            ["node", "node_2", "conv_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, which may come in several rows and batches."""
    node, digest = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "node_2", "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(out)
    yield _digest_rows([(*node, digest.hexdigest())] if node else [])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = (("node", pa.int64()), ("node_2", pa.int64()), ("ends_sha256", pa.string()))
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])


def ids_digests(ends: DataFrame) -> DataFrame:
    """``node, node_2, ends_sha256``: digest of the comma-joined ``conv_id`` of each node, in ascending order.

    Ids are joined in ranges first, so the many ids of one node are spread over
    tasks, and the task that hashes them reads a few long rows.
    """
    order = ["node", "node_2", "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _joined_ids, "node long, node_2 long, conv_id long, ids string")
    return joined.repartition("node", "node_2").sortWithinPartitions(*order).mapInArrow(_digests, "node long, node_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``.  ``conversations`` names those
    that exist by ``conv_id``, for the ones without turns.  Returns, for each node:

    * ``conv_id``, the smallest conversation that starts with it, and ``depth``,
      its number of turns; together they name the node;
    * ``parent_conv_id``, that of the node one turn shorter (null for the root);
    * ``n_convs``: conversations that start with it; ``n_children``: its
      different next turns; ``n_leaves``: nodes without children in its subtree;
    * ``saved_tokens``: bytes in its subtree that need not be read again, as
      each node's last text is read once instead of once a conversation;
    * ``ends_sha256``: digest of the comma-joined ids of the conversations that
      end here.

    Turns are in the order of ``turn``, null first; rows that repeat a number
    are in a fixed order.  Null role and text count as empty, and rows without a
    ``conv_id`` are left out.  Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    work = new_work_dir(spark, "trie")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    prefixes = written(conversation_prefixes(turns), "prefixes")
    ids = prefixes.where("depth = 1").select("conv_id", F.lit(True).alias("has_turns"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(False).alias("has_turns")))
    ids = ids.groupBy("conv_id").agg(F.max("has_turns").alias("has_turns"))
    first_id, n_convs = ids.agg(F.min("conv_id"), F.count("*")).first()

    sketch = spark.sparkContext.broadcast(count_min_sketch(prefixes))

    @F.pandas_udf("boolean")
    def single(node: pd.Series) -> pd.Series:
        return pd.Series(proves_single(sketch.value, node.to_numpy()))

    marked = prefixes.select("*", single("node").alias("single"), (single("before") & (F.col("depth") > 1)).alias("single_before"),
                             single("after").alias("single_after"), single("whole").alias("single_whole"))
    shared = written(marked.where("NOT single"), "shared")
    nodes = written(
        shared.groupBy("node", "node_2").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_turns").alias("longest"),
            *(F.max(c).alias(c) for c in ("depth", "bytes", "before", "before_2", "single_before"))), "nodes")

    # What each conversation is the smallest to have, added up from its end to each of its prefixes.
    owned = nodes.select("conv_id", "depth", "longest", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), F.lit(True).alias("own"))
    chains = shared.select("conv_id", "depth", "node", "node_2", "n_turns", "single_after", "single_whole").join(owned, ["conv_id", "depth"], "left")
    conversation = Window.partitionBy("conv_id")
    from_end = conversation.orderBy(F.desc("depth"))
    own_leaf = F.col("single_whole") | F.coalesce(F.max(F.col("own") & (F.col("longest") == F.col("depth"))).over(conversation), F.lit(False))
    own_child = (F.col("depth") < F.col("n_turns")) & (F.col("single_after") | F.coalesce(F.lag("own").over(from_end), F.lit(False)))
    sums = chains.select("node", "node_2", own_leaf.cast("long").alias("leaf"), own_child.cast("long").alias("child"),
                         F.coalesce(F.sum("saved").over(from_end), F.lit(0)).alias("saved")).groupBy("node", "node_2").agg(
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    no_end = F.sha2(F.lit(""), 256)
    ends = ids_digests(shared.where("depth = n_turns"))
    grouped = nodes.join(sums, ["node", "node_2"]).join(ends, ["node", "node_2"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", no_end))

    one = lambda value, name: F.lit(value).cast("long").alias(name)
    alone = marked.where("single").select(
        "conv_id", "depth", one(1, "n_convs"), F.when(F.col("depth") < F.col("n_turns"), 1).otherwise(0).cast("long").alias("n_children"),
        one(1, "n_leaves"), one(0, "saved_tokens"),
        F.when(F.col("depth") == F.col("n_turns"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_end).alias("ends_sha256"),
        "before", "before_2", "single_before")
    below = written(grouped.select(*alone.columns).unionByName(alone), "below")
    near_parent = below.where("depth = 1 OR single_before").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.lit(first_id)).otherwise(F.col("conv_id")))
    parents = nodes.select(F.col("node").alias("before"), F.col("node_2").alias("before_2"), F.col("conv_id").alias("parent_conv_id"))
    far_parent = below.where("depth > 1 AND NOT single_before").join(parents, ["before", "before_2"])

    turnless = ids.where("NOT has_turns").select(one(0, "node"), one(0, "node_2"), "conv_id")
    top = below.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    turnless_digest = ids_digests(turnless).first()
    root = top.where(F.lit(n_convs) > 0).select(
        F.lit(first_id).cast("long").alias("conv_id"), one(0, "depth"), F.lit(None).cast("long").alias("parent_conv_id"), one(n_convs, "n_convs"),
        "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        (F.lit(turnless_digest.ends_sha256) if turnless_digest else no_end).alias("ends_sha256"))
    return near_parent.select(*_COLUMNS).unionByName(far_parent.select(*_COLUMNS)).unionByName(root)
