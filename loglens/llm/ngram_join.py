"""Near-duplicate classes by an exact n-gram Jaccard join.

Documents and their distinct word shingles form a sparse 0/1 matrix, and the
product of the matrix with its transpose holds the overlap of every two
documents.  Most of it can be left out without losing a link:

1. Shingles found in one document only add nothing to any overlap.  They are
   most of the matrix.  To find the others, each task sends the hashes of its
   shingles to shards by hash range, packed, and a shard returns those that it
   got from two documents.
2. A document left with less than the required share of its shingles can't
   reach the similarity with any other.
3. Two similar documents share one of the rarest shingles of either.  So
   documents are dealt into blocks with those that share such shingles with
   them or with a neighbour, and two blocks are multiplied only when they share
   one and their documents are similar enough in size.  Most blocks hold a few
   documents.

Documents with equal shingle sets are one row of the matrix throughout, and a
shingle that many documents share reaches its shard at most twice per task
block, so neither copies nor common passages gather in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.text_arrays import mix, shingles, text_blocks, words
from loglens.session import new_work_dir

SHINGLE_WORDS = 5
#: Least Jaccard similarity of a link, in percent.
MIN_SIMILARITY = 75
#: Rows of the matrix, and shingles in them, that a task multiplies with as many others.
BLOCK_ROWS, BLOCK_ENTRIES = 512, 500_000
#: Shingles that a shard compares, on average.
SHARD_ENTRIES = 1_000_000

_ENTRY = np.dtype([("doc", "<i8"), ("size", "<i4"), ("gram", "<u8")])


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: first row, ``(row, gram)`` of the distinct shingles, set sizes, set digests."""
    for block in text_blocks(column):
        row, gram = shingles(*words(block), SHINGLE_WORDS)
        sizes = np.bincount(row, minlength=block.rows)
        sums = np.zeros(block.rows, dtype=np.uint64)
        np.add.at(sums, row, mix(gram))
        yield block.first, row, gram, sizes, mix(sums + sizes.astype(np.uint64)).view(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for first, _, _, n, digest in _sets(batch.column("text")):
            sizes[first:first + len(n)], digests[first:first + len(n)] = n, digest
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(digests)],
                                         ["doc_id", "n_shingles", "node"])


def _pack(shards: int):
    """Send each block's matrix entries to shards: by shingle, or ``-1 - x`` for those known to be shared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, row, gram, sizes, digests in _sets(batch.column("text")):
                _, firsts = np.unique(digests, return_index=True)  # equal sets are one matrix row
                single = np.zeros(len(sizes), bool)
                single[firsts] = True
                row, gram = row[single[row]], gram[single[row]]
                order = np.argsort(gram, kind="stable")
                row, gram = row[order], gram[order]
                known = np.zeros(len(gram), bool)
                known[2:] = gram[2:] == gram[:-2]
                target = (gram % np.uint64(shards)).astype(np.int64)
                target[known] = -1 - (digests[row[known]].view(np.uint64) % np.uint64(shards)).astype(np.int64)
                entries = np.empty(len(gram), _ENTRY)
                entries["doc"], entries["size"], entries["gram"] = digests[row], sizes[row], gram
                order = np.lexsort((row, target))
                target, entries = target[order], entries[order]
                cuts = np.flatnonzero(np.diff(target, prepend=target[:1] - 1)) if len(target) else np.zeros(0, np.int64)
                parts = np.split(entries, cuts[1:]) if len(cuts) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(target[cuts]), pa.array([_squeeze(p) for p in parts], pa.binary())], ["shard", "entries"])
    return run


def _squeeze(entries: np.ndarray) -> bytes:
    """Entries sorted by document: each document once, with its size and number of shingles, then the shingles."""
    starts = np.flatnonzero(np.diff(entries["doc"], prepend=entries["doc"][:1] - 1))
    counts = np.diff(starts, append=len(entries)).astype("<i4")
    return b"".join([np.int64(len(starts)).tobytes(), entries["doc"][starts].tobytes(), entries["size"][starts].tobytes(),
                     counts.tobytes(), entries["gram"].tobytes()])


def _unsqueeze(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = int(np.frombuffer(packed, "<i8", 1)[0])
    docs = np.frombuffer(packed, "<i8", n, 8)
    sizes = np.frombuffer(packed, "<i4", n, 8 + 8 * n)
    counts = np.frombuffer(packed, "<i4", n, 8 + 12 * n)
    return np.repeat(docs, counts), np.repeat(sizes, counts), np.frombuffer(packed, "<u8", -1, 8 + 16 * n)


def _shared(key: tuple, table: pa.Table) -> pa.Table:
    """Of a shard's entries, those whose shingle another document has too."""
    docs, sizes, grams = map(np.concatenate, zip(*(_unsqueeze(x.as_py()) for x in table.column("entries"))))
    if key[0].as_py() >= 0:
        order = np.argsort(grams)
        docs, sizes, grams = docs[order], sizes[order], grams[order]
        starts = np.flatnonzero(np.diff(grams, prepend=grams[:1] - np.uint64(1)))
        varied = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
        keep = np.repeat(varied, np.diff(starts, append=len(grams)))
        docs, sizes, grams = docs[keep], sizes[keep], grams[keep]
    return pa.table({"node": docs, "size": sizes.astype(np.int64), "gram": grams.view(np.int64)})


def _multiply(left: pd.DataFrame, right: pd.DataFrame | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs of two blocks, or within one, from their overlap counts."""
    right_rows = left if right is None else right
    a_gram, b_gram = np.concatenate(left["grams"].to_list()), np.concatenate(right_rows["grams"].to_list())
    a_row = np.repeat(np.arange(len(left)), left["grams"].map(len))
    b_row = np.repeat(np.arange(len(right_rows)), right_rows["grams"].map(len))
    common = np.intersect1d(a_gram, b_gram)
    overlap = np.zeros((len(left), len(right_rows)), dtype=np.float32)
    a_at, b_at = np.searchsorted(common, a_gram), np.searchsorted(common, b_gram)
    for low in range(0, len(common), 4096):  # so many shingles at a time
        a = np.zeros((len(left), min(4096, len(common) - low)), dtype=np.float32)
        b = np.zeros((len(right_rows), a.shape[1]), dtype=np.float32)
        for matrix, grams, at, rows in ((a, a_gram, a_at, a_row), (b, b_gram, b_at, b_row)):
            inside = np.flatnonzero((at >= low) & (at < low + a.shape[1]))
            inside = inside[common[at[inside]] == grams[inside]]
            matrix[rows[inside], at[inside] - low] = 1
        overlap += a @ b.T
    union = left["size"].to_numpy()[:, None] + right_rows["size"].to_numpy()[None, :] - overlap
    linked = 100 * overlap >= MIN_SIMILARITY * union
    if right is None:
        linked = np.triu(linked, 1)
    return np.nonzero(linked)


def _block_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the documents of two blocks; of those that close a circle, none is needed."""
    left = group[group["block"] == group["first"]].reset_index(drop=True)
    right = group[group["block"] != group["first"]].reset_index(drop=True)
    same = group["first"].iloc[0] == group["second"].iloc[0]
    i, j = _multiply(left, None if same else right)
    a, b = left["node"].to_numpy()[i], (left if same else right)["node"].to_numpy()[j]
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    needed = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (rx := root(x)) != (ry := root(y)):
            parent[rx] = ry
            needed.append((x, y))
    return pd.DataFrame(needed, columns=["a", "b"], dtype=np.int64)


def candidate_blocks(rare: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal documents into blocks, and find the pairs of blocks that may hold similar ones.

    ``rare`` has ``node, size, gram``: the rarest shingles of each document, of
    which two similar ones share one.  Returns ``node, block`` and ``first,
    second``; a block with more than one document is also paired with itself.
    """
    # A document's home is the smallest hash among its shingles and its neighbours': a class of many copies, each edited
    # elsewhere, has few homes, while a chain of documents has many.
    held = rare.join(rare.groupBy("node").agg(F.min(F.xxhash64("gram")).alias("own")), "node")
    near = held.groupBy("gram").agg(F.min("own").alias("near"))
    homes = held.join(near, "gram").groupBy("node", "size").agg(F.min("near").alias("home"))
    parts = homes.groupBy("home").agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_ENTRIES)).alias("parts"))
    dealt = homes.join(parts, "home").select("node", "size", F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("parts"))).alias("block"))
    sizes = dealt.groupBy("block").agg(F.min("size").alias("least"), F.max("size").alias("most"), F.count("*").alias("n"))
    holders = rare.select("node", "gram").join(dealt.select("node", "block"), "node").select("gram", "block").distinct()
    one, other = holders.withColumnRenamed("block", "first"), holders.withColumnRenamed("block", "second")
    sharing = one.join(other, "gram").where("first < second").select("first", "second").distinct()
    named = lambda end: sizes.select(F.col("block").alias(end), F.col("least").alias(f"{end}_least"), F.col("most").alias(f"{end}_most"))
    alike = (F.col("first_most") * 100 >= F.col("second_least") * MIN_SIMILARITY) & (F.col("second_most") * 100 >= F.col("first_least") * MIN_SIMILARITY)
    across = sharing.join(named("first"), "first").join(named("second"), "second").where(alike).select("first", "second")
    within = sizes.where("n > 1").select(F.col("block").alias("first"), F.col("block").alias("second"))
    return dealt.select("node", "block"), across.unionByName(within)


def _links(documents: DataFrame, work: str, entries: int) -> DataFrame:
    """Links ``a, b`` between shingle sets, enough to connect all that are similar."""
    spark = documents.sparkSession
    written = lambda df, name: df.write.parquet(f"{work}/{name}") or spark.read.parquet(f"{work}/{name}")
    shared = (documents.select("text").mapInArrow(_pack(entries // SHARD_ENTRIES + 1), "shard long, entries binary")
              .groupBy("shard").applyInArrow(_shared, "node long, size long, gram long"))
    enough = 100 * F.size("grams") >= MIN_SIMILARITY * F.col("size")
    rows = written(shared.groupBy("node", "size").agg(F.collect_set("gram").alias("grams")).where(enough), "rows")

    grams = rows.select("node", "size", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (grams.join(counts, "gram").groupBy("node", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams")).where(enough))
    # Rarest first: a similar document shares one of the first size - ceil(75% of size) + 1 shingles, and
    # the ones of a single document, already left out, are the rarest.
    needed = F.ceil(F.col("size") * MIN_SIMILARITY / 100)
    rare = written(ranked.select("node", "size", F.explode(F.slice("grams", F.lit(1), (F.size("grams") - needed + 1).cast("int")))
                                 .alias("g")).select("node", "size", "g.gram"), "rare")
    blocks, pairs = candidate_blocks(rare)
    pairs = written(pairs, "pairs")
    ends = pairs.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    return (ends.join(written(rows.join(blocks, "node"), "blocks"), "block")
            .groupBy("first", "second").applyInPandas(_block_links, "a long, b long"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of near duplicates of each document: ``doc_id, n_shingles, component_id``, one row per input row.

    Words are split at ASCII white space, with A to Z as a to z.  Documents
    link when their sets of five-word shingles have a Jaccard similarity of at
    least 75%; a shorter text is one shingle.  ``component_id`` is the smallest
    ``doc_id`` reachable over links.  A null text or one without words links
    with nothing and keeps its own id.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "ngram-join")
    documents.select("doc_id", "text").mapInArrow(_measure, "doc_id long, n_shingles long, node long").write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    entries = sets.agg(F.sum("n_shingles")).first()[0] or 0
    classes = connected_components(_links(documents, work, entries))
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("low"))
    labelled = nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = labelled.join(lowest, "component").select("node", "component_id")
    linked = sets.where("n_shingles > 0").join(ids, "node").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_of_each_class(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose id names their class, with their columns: one document of each class."""
    others = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)
