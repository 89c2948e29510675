"""Removal of passages that repeat across documents, to the byte.

A byte goes when a 50-byte string that covers it also stands in a document with
a smaller id.  Comparing every 50-byte window of a corpus would move several
times its size, so windows are compared through anchors.  The anchor of a
window is its 20-byte string of the smallest hash.  Equal windows have equal
anchors, and one anchor serves some 16 neighbouring windows, its *reach*.

1. Anchors are compared over the corpus, with a hash of their whole reach.  A
   reach that an earlier document has too is removed as a whole; an anchor that
   no other document has is done with.
2. What is left are the edges of repeated passages: anchors that others have in
   different surroundings.  Only there the windows themselves are compared.

Both comparisons send packed hashes to shards by hash range.  Within a task,
repeats are settled before anything is sent, so a passage that a third of all
documents share reaches its shard a few times per task only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.text_arrays import TextBlock, mix, prefix_hashes, span_hashes, text_blocks
from loglens.session import new_work_dir, shuffles_freed

#: Length of a repeated string, in bytes.
PASSAGE_BYTES = 50
ANCHOR_BYTES = 20
#: Text that is looked at together; a dozen numbers are held for each of its bytes.
BLOCK_BYTES = 1 << 20
#: What is known of an anchor or window of a document: it is removed, or its windows must be compared.
REMOVED, COMPARED = 1, 2

_SPAN = PASSAGE_BYTES - ANCHOR_BYTES + 1
_PLACE_BITS = np.uint64(24)
_PLACE = np.uint64((1 << 24) - 1)


@dataclass
class Anchors:
    """Anchors of a block; those of one row lie together.  Windows starting at ``low`` to ``high`` are the reach."""

    prefix: np.ndarray
    row: np.ndarray
    low: np.ndarray
    high: np.ndarray
    key: np.ndarray
    reach: np.ndarray


def find_anchors(block: TextBlock) -> Anchors:
    data, offsets = block.data, block.offsets
    prefix = prefix_hashes(data)
    starts = np.arange(max(len(data) - PASSAGE_BYTES + 1, 0))
    row = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + PASSAGE_BYTES <= offsets[row + 1]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Anchors(prefix, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    keys = span_hashes(prefix, places, places + ANCHOR_BYTES)
    # The smallest hash of 31 neighbours, the leftmost of equals, with its place in the low bits.
    least = keys >> _PLACE_BITS << _PLACE_BITS | places.astype(np.uint64) & _PLACE
    width = 1
    while 2 * width <= _SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(starts)], least[_SPAN - width:_SPAN - width + len(starts)])
    starts, row = starts[inside], row[inside]
    place = starts + ((least[inside] - starts.astype(np.uint64)) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(row, prepend=-1))
    low, high = starts[first], starts[np.append(first[1:], len(starts)) - 1]
    reach = mix(span_hashes(prefix, low, high + PASSAGE_BYTES) + (place[first] - low).astype(np.uint64))
    return Anchors(prefix, row[first], low, high, keys[place[first]], reach)


def _windows(anchors: Anchors, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and start of each window in the reach of the chosen anchors."""
    sizes = anchors.high[chosen] - anchors.low[chosen] + 1
    anchor = np.repeat(chosen, sizes)
    return anchor, anchors.low[anchor] + np.arange(len(anchor)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _settle(doc: np.ndarray, key: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key, reach and document; also return which entries an earlier document settles, and which keys vary."""
    order = np.lexsort((doc, reach, key))
    doc, key, reach = doc[order], key[order], reach[order]
    new_key = np.diff(key, prepend=~key[:1]) != 0
    new_reach = new_key | (np.diff(reach, prepend=~reach[:1]) != 0)
    first = np.maximum.accumulate(np.where(new_reach, np.arange(len(key)), 0))
    removed = doc > doc[first]
    group = np.cumsum(new_key) - 1
    varied = np.bincount(group, weights=new_reach)[group] > 1 if len(key) else removed
    return order, removed, varied, np.cumsum(new_reach) - 1


def _name(key: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """One value for an anchor in its surroundings, or for a window, whose ``reach`` is 0."""
    return mix(key + reach * np.uint64(0x9E3779B97F4A7C15))


def _packed(doc: np.ndarray, key: np.ndarray, reach: np.ndarray, shards: int) -> pa.RecordBatch:
    """Entries of one block by shard.  What the block has settled by itself goes to odd and even shards below 0."""
    order, removed, varied, unit = _settle(doc, key, reach)
    doc, key, reach = doc[order], key[order], reach[order]
    # Of one reach the earliest document stands for all, and of one key two reaches show that it varies.
    first_unit = unit[np.searchsorted(key, key)]
    known = removed | (unit - first_unit > 1)
    again = ~known & (np.diff(unit, prepend=-1) == 0)  # the same string twice in one document
    shard = (key % np.uint64(shards)).astype(np.int64)
    spread = (mix(doc[known].view(np.uint64)) % np.uint64(shards)).astype(np.int64)
    shard[known] = -2 * spread - np.where(removed[known], REMOVED, COMPARED)
    doc, key, reach, shard = doc[~again], key[~again], reach[~again], shard[~again]
    order = np.lexsort((doc, shard))
    doc, key, reach, shard = doc[order], key[order], reach[order], shard[order]
    cuts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1)) if len(shard) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(shard))
    parts = lambda a: pa.array([a[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(shard[cuts]), parts(doc), parts(key), parts(reach)],
                                      ["shard", "doc", "key", "reach"])


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """What a shard finds out about each entry; entries that no other document has are left out."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])
    doc, value, reach = read("doc", "<i8"), read("key", "<u8"), read("reach", "<u8")
    shard = key[0].as_py()
    state = np.full(len(doc), REMOVED if shard % 2 else COMPARED, np.int32)
    if shard >= 0:
        order, removed, varied, _ = _settle(doc, value, reach)
        doc, value, reach = doc[order], value[order], reach[order]
        state = np.where(removed, REMOVED, np.where(varied, COMPARED, 0)).astype(np.int32)
    found = state > 0
    return pa.table({"doc_id": doc[found], "name": _name(value[found], reach[found]).view(np.int64), "state": state[found]})


def _listed(batch: pa.RecordBatch, column: str, block: TextBlock, row: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Which names are in their row's list in the given column."""
    lists = batch.column(column).slice(block.first, block.rows)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    tagged = lambda r, k: mix(k + mix(r.astype(np.uint64) + np.uint64(1)))
    return np.isin(tagged(row, name), tagged(np.repeat(np.arange(block.rows), sizes), listed))


def _doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _send_anchors(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _doc_ids(batch)
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                a = find_anchors(block)
                yield _packed(ids[block.first + a.row], a.key, a.reach, shards)
    return run


def _send_windows(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _doc_ids(batch)
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                a = find_anchors(block)
                anchor, start = _windows(a, np.flatnonzero(_listed(batch, "compared", block, a.row, _name(a.key, a.reach))))
                hashes = span_hashes(a.prefix, start, start + PASSAGE_BYTES)
                yield _packed(ids[block.first + a.row[anchor]], hashes, np.zeros(len(hashes), np.uint64), shards)
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), BLOCK_BYTES):
            a = find_anchors(block)
            names = _name(a.key, a.reach)
            whole = _listed(batch, "removed", block, a.row, names)
            anchor, start = _windows(a, np.flatnonzero(_listed(batch, "compared", block, a.row, names)))
            hashes = span_hashes(a.prefix, start, start + PASSAGE_BYTES)
            start = start[_listed(batch, "windows", block, a.row[anchor], _name(hashes, np.zeros_like(hashes)))]
            change = np.zeros(len(block.data) + 1, dtype=np.int64)
            np.add.at(change, np.concatenate([a.low[whole], start]), 1)
            np.add.at(change, np.concatenate([a.high[whole], start]) + PASSAGE_BYTES, -1)
            covered = np.cumsum(change[:-1]) > 0
            out = []
            for low, high in zip(block.offsets[:-1], block.offsets[1:]):
                cut = covered[low:high]
                kept = block.data[low:high][~cut]
                spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + int(cut[:1].any())
                out.append((int(high - low), int(high - low) - len(kept), spans, kept.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, block.rows), *(pa.array([x[i] for x in out], pa.int64()) for i in range(3)),
                 pa.array([x[3] for x in out], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document without what repeats from earlier ones: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Texts are UTF-8 bytes, and a null text is empty.  Whether a string repeats
    is judged on the input, not on what is left of it.  ``n_spans`` counts the
    removed runs, and ``kept`` holds the remaining bytes.  One row per input
    row; rows with one ``doc_id`` don't remove each other's bytes, and rows
    without an id come after all others.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "passages")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = F.lit((1 << 63) - 1)
    documents = documents.select("doc_id", "text", F.coalesce("doc_id", last).alias("id"))

    def compared(packed: DataFrame, name: str) -> DataFrame:
        states = packed.groupBy("shard").applyInArrow(_compare, "doc_id long, name long, state int")
        names = lambda state: F.collect_set(F.when(F.col("state") == state, F.col("name")))
        lists = states.groupBy(F.col("doc_id").alias("id")).agg(names(REMOVED).alias("removed"), names(COMPARED).alias("compared"))
        with shuffles_freed(spark):
            lists.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    entries = "shard long, doc binary, key binary, reach binary"
    anchors = compared(documents.select("doc_id", "text").mapInArrow(_send_anchors(shards), entries), "anchors")
    edges = documents.join(anchors.where(F.size("compared") > 0).select("id", "compared"), "id")
    windows = compared(edges.select("doc_id", "text", "compared").mapInArrow(_send_windows(shards), entries), "windows")
    lists = anchors.join(windows.select("id", F.col("removed").alias("windows")), "id", "left")
    return documents.join(lists, "id", "left").select("doc_id", "text", "removed", "compared", "windows").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
