"""Language-model scores by deleted interpolation of word n-grams.

A word's probability mixes three estimates: its share of the words that follow
the one before it, its share of all words, and an equal share for every word,
unknown ones included.  The weights depend on how often the word before was
seen.  Expectation-maximisation learns them on held-out counts: each training
document in turn is left out, and predicted from the counts of all others.

Counts are of the whole corpus and stay distributed.  Texts are turned into
blocks, each with a list of its different words and word pairs.  A block asks
for their counts, by shards of the hash range, and gets them back in the order
it asked.  So a pair is sent once a block however often it stands there, and no
table of counts is sent to every task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.text_arrays import mix, text_blocks, words
from loglens.session import new_work_dir

#: Text in a block, in bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Tokens for each shard.  It gets at most so many words, and as many pairs.
SHARD_TOKENS = 2_000_000
#: Contexts are grouped by the logarithm of their count.
CONTEXT_BUCKETS = 48
#: Width of the steps in which estimates are told apart while weights are learned, as natural logarithm.
RATIO_STEP = 0.1
MAX_ROUNDS, LEAST_CHANGE = 500, 1e-6

#: What ends every text, and what stands before its first word.
END, START = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)

_PACK = "block binary, doc_ids binary, known_ids binary, starts binary, training binary, words binary, tokens binary, train_tokens long"


def _planes(values: np.ndarray) -> bytes:
    """Small numbers as four runs of bytes, of which the higher ones are nearly all zero and compress well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of the block's words, the most frequent first."""
    for batch in batches:
        ids, training = batch.column("doc_id"), batch.column("training").to_numpy(zero_copy_only=False)
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(0).to_numpy()
        for block in text_blocks(batch.column("text"), BLOCK_BYTES):
            hashes, row_starts = words(block)
            hashes = np.insert(hashes, row_starts[1:], END)
            starts = row_starts + np.arange(block.rows + 1)
            found, tokens, n = np.unique(hashes, return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            rows = slice(block.first, block.first + block.rows)
            tokens = place[tokens]
            values = [uuid.uuid4().bytes, ids[rows].tobytes(), known[rows].tobytes(), starts.tobytes(), training[rows].tobytes(),
                      found[order].tobytes(), _planes(tokens)]
            train_tokens = int(np.diff(starts)[training[rows]].sum())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([v], pa.binary()) for v in values), pa.array([train_tokens])],
                [c.split()[0] for c in _PACK.split(", ")])


def _pairs(tokens: np.ndarray, starts: np.ndarray, n_words: int) -> np.ndarray:
    """For each token, one number for it and the token before it; ``n_words`` stands before the first."""
    before = np.roll(tokens, 1)
    before[starts[:-1]] = n_words
    return before * n_words + tokens


class _Block:
    """An encoded block: its words, its pairs, and which of them each token is."""

    def __init__(self, row: dict):
        self.starts, self.words = np.frombuffer(row["starts"], np.int64), np.frombuffer(row["words"], np.uint64) if row.get("words") else None
        self.tokens = _numbers(row["tokens"])
        self.training = np.frombuffer(row["training"], bool)
        self.n_words = int(self.tokens.max()) + 1
        self.pairs, self.pair = np.unique(_pairs(self.tokens, self.starts, self.n_words), return_inverse=True)
        self.row = np.repeat(np.arange(len(self.training)), np.diff(self.starts))

    def before(self) -> np.ndarray:
        """Number of the word before each token."""
        return self.pairs[self.pair] // self.n_words


def _ask(shards: int):
    """Each block's words and pairs by shard, with their counts in its training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _Block(row)
                counted = block.training[block.row]
                known = np.append(block.words, START)
                pairs = mix(known[block.pairs // block.n_words] * np.uint64(3) + known[block.pairs % block.n_words])
                for kind, keys, at in (("word", block.words, block.tokens), ("pair", pairs, block.pair)):
                    n = np.bincount(at[counted], minlength=len(keys))
                    shard = (keys % np.uint64(shards)).astype(np.int64)
                    order = np.argsort(shard, kind="stable")
                    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
                    parts = np.split(order, cuts[1:])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["block"]] * len(parts), pa.binary()), pa.array([kind] * len(parts)), pa.array(shard[order][cuts]),
                         pa.array([keys[p].tobytes() for p in parts], pa.binary()), pa.array([_planes(n[p]) for p in parts], pa.binary())],
                        ["block", "kind", "shard", "keys", "counts"])
    return run


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Counts over all blocks, for each block in the order it asked, and how many different keys training texts have."""
    keys = np.concatenate([np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")])
    counts = np.concatenate([_numbers(c.as_buffer()) for c in table.column("counts")])
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order][:1]))
    sums = np.add.reduceat(counts[order], starts)
    total = np.empty(len(keys), np.int64)
    total[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    ends = np.cumsum([len(k.as_buffer()) // 8 for k in table.column("keys")])
    answers = [_wide(part) for part in np.split(total, ends[:-1])]
    n = len(answers)
    return pa.table({"block": table.column("block"), "kind": table.column("kind"), "shard": table.column("shard"),
                     "counts": pa.array(answers, pa.binary()), "distinct": np.full(n, np.count_nonzero(sums))})


def _wide(counts: np.ndarray) -> bytes:
    """Counts of any size, as eight runs of bytes."""
    return np.ascontiguousarray(counts.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _counts(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _receive(shards: int):
    """Put a block's answers back into the order of its words and pairs."""
    def run(key: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(blocks.to_pylist()[0])
        known = np.append(block.words, START)
        pairs = mix(known[block.pairs // block.n_words] * np.uint64(3) + known[block.pairs % block.n_words])
        found = {}
        for kind, keys in (("word", block.words), ("pair", pairs)):
            parts = {a["shard"]: a["counts"] for a in answers.to_pylist() if a["kind"] == kind}
            order = np.argsort((keys % np.uint64(shards)).astype(np.int64), kind="stable")
            counts = np.empty(len(keys), np.int64)
            counts[order] = np.concatenate([_counts(parts[s]) for s in sorted(parts)])
            found[kind] = _wide(counts)
        kept = ["doc_ids", "known_ids", "starts", "training", "tokens"]
        return pa.table({**{c: blocks.column(c) for c in kept}, "word_counts": pa.array([found["word"]], pa.binary()),
                         "pair_counts": pa.array([found["pair"]], pa.binary())})
    return run


_COUNTED = "doc_ids binary, known_ids binary, starts binary, training binary, tokens binary, word_counts binary, pair_counts binary"


def _context_counts(block: _Block, word_counts: np.ndarray, texts: np.ndarray | int) -> np.ndarray:
    """How often the word before each token was seen; at the start of a text, the number of training texts."""
    return np.append(word_counts, texts)[block.before()]


def _bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64), CONTEXT_BUCKETS - 1)


def _held_out(tokens: int, distinct: int, texts: int):
    """How well each estimate predicts the tokens of every training text from all others: tokens by bucket and ratios.

    ``pair`` and ``word`` are the estimates in units of the equal share, in steps of their logarithm.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _Block(row)
                word_counts, pair_counts = _counts(row["word_counts"]), _counts(row["pair_counts"])
                own = lambda at: np.unique(block.row * (int(at.max()) + 1) + at, return_inverse=True, return_counts=True)[1:]
                in_text = lambda at: (lambda inverse, n: n[inverse])(*own(at))
                before = block.before()
                word = word_counts[block.tokens] - in_text(block.tokens)
                pair = pair_counts[block.pair] - in_text(block.pair)
                context = _context_counts(block, word_counts, texts) - in_text(before)
                others = tokens - np.diff(block.starts)[block.row]
                ratios = [np.where(context > 0, pair / np.maximum(context, 1), 0.0), word / np.maximum(others, 1)]
                used = block.training[block.row]
                steps = [np.where(r > 0, np.round(np.log(np.maximum(r, 1e-300) * (distinct + 1)) / RATIO_STEP), -9999).astype(np.int64)[used] for r in ratios]
                cells, n = np.unique(np.stack([np.where(context > 0, _bucket(context), -1)[used], *steps]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(n)], ["bucket", "pair", "word", "n"])
    return run


def learned_weights(cells: np.ndarray) -> np.ndarray:
    """Weights of the pair, word and equal estimates for each bucket of contexts, by expectation-maximisation.

    ``cells`` has rows of bucket, steps of the pair and word estimates, and the
    number of held-out tokens.  A bucket without any takes those of the next lower one.
    The last row is for unseen contexts, which have no pair estimate.
    """
    weights = np.tile([0.3, 0.6, 0.1], (CONTEXT_BUCKETS + 1, 1))
    weights[-1] = 0.0, 0.9, 0.1
    for bucket in (-1, *range(CONTEXT_BUCKETS)):
        here = cells[cells[:, 0] == bucket]
        if not len(here):
            if bucket > 0:
                weights[bucket] = weights[bucket - 1]
            continue
        estimates = np.where(here[:, 1:3] > -9999, np.exp(here[:, 1:3] * RATIO_STEP), 0.0)
        estimates = np.column_stack([estimates, np.ones(len(here))])
        for _ in range(MAX_ROUNDS):
            shares = estimates * weights[bucket]
            new = (shares / shares.sum(axis=1, keepdims=True) * here[:, 3:]).sum(axis=0)
            # One more token predicted by the equal share, so that it is never ruled out.
            new = (new + [0, 0, 1]) / (here[:, 3].sum() + 1)
            change = np.abs(new - weights[bucket]).max()
            weights[bucket] = new
            if change < LEAST_CHANGE:
                break
    return weights


def _score(tokens: int, distinct: int, texts: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _Block(row)
                word_counts, pair_counts = _counts(row["word_counts"]), _counts(row["pair_counts"])
                word, context = word_counts[block.tokens], _context_counts(block, word_counts, texts)
                chosen = weights[np.where(context > 0, _bucket(context), CONTEXT_BUCKETS)]
                p = (chosen[:, 0] * pair_counts[block.pair] / np.maximum(context, 1) + chosen[:, 1] * word / max(tokens, 1)
                     + chosen[:, 2] / (distinct + 1))
                sums = lambda values: np.bincount(block.row, weights=values, minlength=len(block.training))
                ids = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=~np.frombuffer(row["known_ids"], bool))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(~block.training), pa.array(np.diff(block.starts)), pa.array(sums(word > 0).astype(np.int64)),
                     pa.array(np.full(len(ids), tokens)), pa.array(sums(np.log10((word + 1) / (tokens + distinct + 1)))), pa.array(sums(np.log10(p)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of each whole text under a model of those where ``training`` is true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, one row per row of ``documents`` (``doc_id, text``).  Tokens are the
    words between ASCII white space, A to Z as a to z, and one end for each
    text; a null or empty text is just an end.  ``n_known`` of them stand in
    training texts, which have ``train_tokens``.  ``base_score`` is from word
    counts alone, each raised by one.  A null ``training`` is false.  Without
    training texts nothing is known, and all scores are 0.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "interpolation")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    blocks = written(documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(_encode, _PACK), "blocks")
    size, tokens = blocks.agg(F.sum(F.octet_length("tokens")), F.coalesce(F.sum("train_tokens"), F.lit(0))).first()
    shards = (size or 0) // 4 // SHARD_TOKENS + 1
    asked = blocks.select("block", "starts", "training", "words", "tokens").mapInArrow(
        _ask(shards), "block binary, kind string, shard long, keys binary, counts binary")
    answers = written(asked.groupBy("kind", "shard").applyInArrow(
        _answer, "block binary, kind string, shard long, counts binary, distinct long"), "answers")
    distinct = answers.where("kind = 'word'").groupBy("shard").agg(F.max("distinct").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    texts = documents.where(training).count()
    counted = written(blocks.drop("train_tokens").groupBy("block").cogroup(
        answers.drop("distinct").groupBy("block")).applyInArrow(_receive(shards), _COUNTED), "counted")

    cells = counted.mapInArrow(_held_out(tokens, distinct, texts), "bucket long, pair long, word long, n long")
    # Bounded by the number of buckets and steps.
    summed = cells.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64)
    weights = learned_weights(summed) if tokens else np.tile([0.0, 0.0, 1.0], (CONTEXT_BUCKETS + 1, 1))
    return counted.mapInArrow(_score(tokens, distinct, texts, weights),
                              "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
