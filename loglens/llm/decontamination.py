"""Benchmark decontamination by latent semantic retrieval.

Documents are read as overlapping passages of 48 words, weighted by TF-IDF over
the benchmark's vocabulary.  A randomised singular value decomposition of all
passages, summed up over the cluster, gives a latent space in which passages
and benchmark items are compared by cosine.  Items longer than a passage can
hold are searched for in parts.  Around passages near a part, and only there,
texts are compared with the whole item word by word: the longest common
subsequence tells how much of the item is there, in order, even where words
were changed, added or left out, and whether its closing part, the answer, is.

What is broadcast is the benchmark and its vocabulary.  Its size is checked
first and doesn't depend on the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.text_arrays import TextBlock, text_blocks, words

#: Passages start every so many words and are twice as long.
STRIDE = 24
#: Most words of an item that are searched for as one.  Wherever a part of this length stands, a passage holds 5/6 of it:
#: with :data:`MIN_OVERLAP` of its words left, that is still :data:`MIN_SIMILARITY`.
PART_WORDS = 36
#: Dimensions of the latent space.
RANK = 256
#: So many of them travel in one row when tasks' sums are added up.
COLUMNS = 64
#: Least cosine of a candidate, times the length of the passage's vector in units of the part's.  The factor keeps
#: passages that hold all of a short item, and drops those that share a word or two with one.
MIN_SIMILARITY = 0.5
#: Share of an item's words, in order, that a leak holds: with the answer, and without.
MIN_OVERLAP, MIN_OVERLAP_WITHOUT_ANSWER = 0.6, 0.8
#: Words in more than this share of the items tell few apart and weigh less, the less the more items have them.  The
#: documents don't decide this, as a leak copied into many of them would make its own words common.
COMMON_WORD_SHARE = 0.01
#: Cosines of passages and parts that are held at a time.
PRODUCTS = 4_000_000
#: A larger benchmark is to be checked in parts.
MAX_BENCHMARK_CHARS = 50_000_000


@dataclass
class Benchmark:
    """Items as word numbers of the vocabulary, which holds every word of every item."""

    item_ids: list
    items: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray | None = None
    #: Squared weights of the words that few items have, 0 for the others.
    telling: np.ndarray | None = None
    least_mass: float = 0.0
    space: np.ndarray | None = None

    def parts(self) -> list[tuple[int, int, np.ndarray]]:
        """Items cut into parts of about equal length: number of the item, place of the part in it, and its words."""
        out = []
        for k, item in enumerate(self.items):
            place = 0
            for part in np.array_split(item, -(-len(item) // PART_WORDS)):
                out.append((k, place, part))
                place += len(part)
        return out

    def set_weights(self, shares: np.ndarray) -> None:
        """Weigh each vocabulary word, of which ``shares`` of the documents hold it.

        No weight is 0, so an item made only of common words can be found too.
        A text listed under several ids counts once.
        """
        texts = {item.tobytes(): np.unique(item) for item in self.items}
        in_texts = np.bincount(np.concatenate(list(texts.values())), minlength=len(shares))
        common = max(1, COMMON_WORD_SHARE * len(texts))
        self.weights = np.log(1 + 1 / shares) * np.minimum(common / in_texts, 1) ** 0.5
        self.telling = np.where(in_texts <= common, np.square(self.weights), 0.0)
        self.least_mass = np.inf
        for _, _, part in self.parts():
            found, n = np.unique(part, return_counts=True)
            whole, telling = np.square(n * self.weights[found]).sum(), (n * n * self.telling[found]).sum()
            # What common words can't make up for, if the passage has each as often as the part.
            missing = telling - (1 - MIN_SIMILARITY) * whole
            self.least_mass = min(self.least_mass, max(missing, 0.0) / n[self.telling[found] > 0].max(initial=1))

    def mixed_parts(self, seed: int) -> np.ndarray:
        """:data:`RANK` random mixtures of the parts' TF-IDF vectors, as columns."""
        parts = [part for _, _, part in self.parts()]
        shares = np.random.default_rng(seed).standard_normal((len(parts), RANK))
        out = np.zeros((len(self.vocabulary), RANK))
        _add_rows(out, np.concatenate(parts), shares, np.repeat(np.arange(len(parts)), [len(part) for part in parts]))
        return out * self.weights[:, None]

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, or -1 for a word that no item has."""
        known = np.zeros(1 << 20, dtype=bool)
        known[self.vocabulary & np.uint64(len(known) - 1)] = True
        numbers = np.full(len(hashes), -1, dtype=np.int32)
        maybe = np.flatnonzero(known[hashes & np.uint64(len(known) - 1)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        exact = self.vocabulary[at] == hashes[maybe]
        numbers[maybe[exact]] = at[exact]
        return numbers


def load_benchmark(benchmark: DataFrame) -> Benchmark:
    """Bring ``benchmark`` (``item_id, text``) to the driver.  Items without words are left out."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {chars} characters; check it in parts of {MAX_BENCHMARK_CHARS}")
    rows = benchmark.select("item_id", "text").distinct().toArrow()
    ids, items = [], []
    for block in text_blocks(rows.column("text").combine_chunks()):
        hashes, starts = words(block)
        items += np.split(hashes, starts[1:-1])
    ids = [(i, item) for i, item in zip(rows.column("item_id").to_pylist(), items) if len(item)]
    vocabulary = np.unique(np.concatenate([item for _, item in ids])) if ids else np.zeros(0, np.uint64)
    return Benchmark([i for i, _ in ids], [np.searchsorted(vocabulary, item) for _, item in ids], vocabulary)


def _document_counts(shared):
    """Number of texts that hold each vocabulary word; word -1 counts the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        counts, total = np.zeros(len(bench.vocabulary), np.int64), 0
        for batch in batches:
            total += len(batch)
            for block in text_blocks(batch.column("text")):
                hashes, starts = words(block)
                numbers = bench.word_numbers(hashes)
                row = np.repeat(np.arange(block.rows), np.diff(starts))[numbers >= 0]
                pairs = np.unique(row * len(bench.vocabulary) + numbers[numbers >= 0])
                counts += np.bincount(pairs % len(bench.vocabulary), minlength=len(bench.vocabulary))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], total))], ["word", "n"])
    return run


def _add_rows(out: np.ndarray, keys: np.ndarray, vectors: np.ndarray, picks: np.ndarray) -> None:
    """``out[keys] += vectors[picks]`` with repeated keys: first their first rows, then their second, and so on."""
    order = np.argsort(keys, kind="stable")
    keys, picks = keys[order], picks[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    place = np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))
    order, low = np.argsort(place, kind="stable"), 0
    for high in np.cumsum(np.bincount(place)):
        rows = order[low:high]
        out[keys[rows]] += vectors[picks[rows]]
        low = high


class _Passages:
    """Passages of a block that could match a part of an item.

    A copy that reaches :data:`MIN_SIMILARITY` has some words that few items
    have, unless the part itself has too few.  Passages with less weight in such
    words than any part takes are left out.  Most are far below.
    """

    def __init__(self, bench: Benchmark, block: TextBlock):
        hashes, self.row_starts = words(block)
        self.numbers = bench.word_numbers(hashes)
        stretches = -(-np.diff(self.row_starts) // STRIDE)
        offsets = np.concatenate([[0], np.cumsum(stretches)])
        at = np.flatnonzero(self.numbers >= 0)
        row = np.searchsorted(self.row_starts, at, side="right") - 1
        stretch = offsets[row] + (at - self.row_starts[row]) // STRIDE
        mass = np.bincount(stretch, weights=bench.telling[self.numbers[at]], minlength=offsets[-1])
        follows = np.ones(offsets[-1], dtype=bool)  # whether the next stretch is of the same row
        follows[offsets[1:][stretches > 0] - 1] = False
        heavy = mass + np.append(mass[1:], 0) * follows >= bench.least_mass
        begins = np.flatnonzero(heavy)
        needed = heavy.copy()
        needed[begins[follows[begins]] + 1] = True
        slots = np.cumsum(needed) - 1
        self.rows = np.searchsorted(offsets, begins, side="right") - 1
        self.starts = self.row_starts[self.rows] + (begins - offsets[self.rows]) * STRIDE
        self.first, self.double = slots[begins], follows[begins]
        self.words, self.slots, self.size = self.numbers[at[needed[stretch]]], slots[stretch[needed[stretch]]], int(needed.sum())

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """The vector of each passage: the sum over its words."""
        out = np.zeros((self.size + 1, vectors.shape[1]), dtype=np.float32)
        _add_rows(out, self.slots, vectors, self.words)
        return out[self.first] + out[self.first + 1] * self.double[:, None]

    def add_to_words(self, images: np.ndarray, total: np.ndarray) -> None:
        """Add each passage's image to the rows of ``total`` of all its words."""
        around = np.zeros((self.size + 1, images.shape[1]), dtype=np.float32)
        around[self.first] += images
        around[self.first[self.double] + 1] += images[self.double]
        _add_rows(total, self.words, around, self.slots)


def _sketch(shared):
    """This task's part of ``A'A S``: ``A`` the weighted passages, ``S`` the random start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        weighted = (bench.weights[:, None] * bench.space).astype(np.float32)
        total = np.zeros(bench.space.shape)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                passages = _Passages(bench, block)
                passages.add_to_words(passages.sums(weighted), total)
        total *= bench.weights[:, None]
        seen = np.flatnonzero(total.any(axis=1))
        for part in range(0, RANK, COLUMNS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen), pa.array(np.full(len(seen), part)), *(pa.array(total[seen, part + k]) for k in range(COLUMNS))],
                ["word", "part", *(f"v{k}" for k in range(COLUMNS))])
    return run


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        vectors = (bench.weights[:, None] * bench.space).astype(np.float32)
        parts = bench.parts()
        targets = np.stack([vectors[part].sum(axis=0) for _, _, part in parts])
        targets /= np.maximum(np.square(targets).sum(axis=1, keepdims=True), 1e-12)
        items = [item.tolist() for item in bench.items]
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, float, bool]] = {}
            for block in text_blocks(batch.column("text")):
                p = _Passages(bench, block)
                latent = p.sums(vectors)
                # Where an item would begin, by the place of the part that was found.  Parts of one copy agree on it.
                near: dict[tuple[int, int, int], float] = {}
                step = max(PRODUCTS // len(targets), 1)
                for low in range(0, len(latent), step):
                    similar = latent[low:low + step] @ targets.T
                    for at, part in zip(*np.nonzero(similar >= MIN_SIMILARITY)):
                        k, place, _ = parts[part]
                        key = int(p.rows[low + at]), k, int(p.starts[low + at]) - place // STRIDE * STRIDE
                        near[key] = max(near.get(key, 0.0), float(similar[at, part]))
                for (row, k, start), similarity in near.items():
                    item = items[k]
                    begin = max(start - len(item), p.row_starts[row])
                    end = min(start + 2 * STRIDE + len(item), p.row_starts[row + 1])
                    span = p.numbers[begin:end]
                    span = span[span >= 0].tolist()
                    overlap = common_subsequence(item, span) / len(item)
                    if overlap < MIN_OVERLAP:
                        continue
                    answer = item[-max(1, len(item) // 4):]
                    answered = 2 * common_subsequence(answer, span) > len(answer)
                    if answered or overlap >= MIN_OVERLAP_WITHOUT_ANSWER:
                        key = (block.first + row, k)
                        found[key] = max(found.get(key, (0.0, 0.0, False)), (overlap, similarity, answered))
            rows = pa.array([row for row, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(rows), pa.array([bench.item_ids[k] for _, k in found], pa.int64()),
                *(pa.array([v[i] for v in found.values()], t) for i, t in ((1, pa.float64()), (0, pa.float64()), (2, pa.bool_()))),
            ], ["doc_id", "item_id", "similarity", "overlap", "has_answer"])
    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame, seed: int = 7) -> DataFrame:
    """Benchmark items found in whole texts: ``doc_id, item_id, similarity, overlap, has_answer``.

    One row for each input row and item that leaked into it.  ``overlap`` is
    the share of the item's words that the document holds in order; words are
    split at white space and compare without regard to the case of A to Z.
    Null and empty texts leak nothing, and an empty benchmark finds nothing.
    """
    context = documents.sparkSession.sparkContext
    bench = load_benchmark(benchmark)
    schema = "doc_id long, item_id long, similarity double, overlap double, has_answer boolean"
    if not bench.items:
        return documents.sparkSession.createDataFrame([], schema)
    texts = documents.select("text")
    counted = texts.mapInArrow(_document_counts(context.broadcast(bench)), "word long, n long").groupBy("word").agg(F.sum("n"))
    counts = dict(counted.collect())
    total = max(counts.pop(-1, 0), 1)
    shares = np.full(len(bench.vocabulary), 0.5) / total
    for word, n in counts.items():
        shares[word] = n / total
    bench.set_weights(shares)

    # The random start mixes the parts: what matters of the passages' space is where they lie in it.
    bench.space = bench.mixed_parts(seed)
    columns = [f"v{k}" for k in range(COLUMNS)]
    sketch = texts.mapInArrow(_sketch(context.broadcast(bench)),
                              "word long, part long, " + ", ".join(f"{c} double" for c in columns))
    product = np.zeros(bench.space.shape)
    for part, image in sketch.groupBy("word", "part").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().groupby("part"):
        product[image["word"], part:part + COLUMNS] = image[columns].to_numpy()
    # The range of A'A S approximates the leading right singular vectors of A.  Adding S itself keeps the directions
    # of items that no passage is near.
    scale = np.linalg.norm(product) or 1.0
    bench.space = np.linalg.svd(product / scale + bench.space / np.linalg.norm(bench.space), full_matrices=False)[0]
    return documents.select("doc_id", "text").mapInArrow(_search(context.broadcast(bench)), schema)


def clean_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``documents`` without a leak, with their columns.

    Documents without an id can't be told apart, so a leak in one drops them all.
    """
    leaking = leaks.select("doc_id").distinct()
    return documents.join(leaking, documents["doc_id"].eqNullSafe(leaking["doc_id"]), "left_anti")
