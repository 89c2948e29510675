"""Quality classifier: an interpolated modified Kneser-Ney model of trusted text.

The model predicts each byte of a text from the three before it.  Its counts
come from all documents that labels call good, and stay a distributed table
throughout:

1. One pass counts the four-byte grams of all texts, with how often each stands
   in trusted ones.
2. Joins of a gram with its history and its shorter ending give probabilities.
3. A second pass sends each block's grams, packed with the rows they stand in,
   to the shard that holds their probabilities.  Sums come back by text.

A text is less surprising to a model that has counted it.  So trusted texts are
dealt into two halves by digest, each half has its own model, and every text is
scored by the half that it isn't, or wouldn't be, in.  A document is rejected
when its perplexity is further above the median of its language than that of
nearly all trusted texts is.  The longer a text, the less chance moves its
perplexity, so distances count in proportion to the root of its length.  That
tells a long run of one word, which is only a little above the median, from a
short sentence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.text_arrays import text_blocks
from loglens.session import new_work_dir

#: Bytes in a gram.
ORDER = 4
#: Parts of the table of probabilities, an odd number as grams are dealt by remainder.  More parts make tasks smaller,
#: and more sums come back.
SHARDS = 7
#: Quantile of the trusted texts' distance from their language's median, up to which documents are accepted.
ACCEPTED_QUANTILE = 0.997
#: Trusted texts that a language needs for a quantile of its own.  With fewer, the quantile over all languages holds.
MIN_FOR_QUANTILE = 334
#: Trusted texts that a language needs for a median.  With fewer, nothing is known of it, and its documents are accepted.
MIN_FOR_MEDIAN = 10
#: So many ids of trusted documents, 8 bytes each, are sent to every task; more are joined by a shuffle.
MAX_SENT_IDS = 5_000_000


def _grams(column: pa.Array, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: gram, row and count of the distinct grams of each wanted row, sorted by gram and row."""
    for block in text_blocks(column):
        n = max(len(block.data) - ORDER + 1, 0)
        row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
        inside = row[:n] == row[ORDER - 1:] if n else np.zeros(0, bool)
        inside &= wanted[block.first + row[:n]]
        gram = np.zeros(n, np.int64)
        for j in range(ORDER):
            gram = gram << 8 | block.data[j:j + n]
        keys, counts = np.unique(gram[inside] * block.rows + row[:n][inside], return_counts=True)
        yield keys // block.rows, block.first + keys % block.rows, counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams of all texts, and their counts in either half of the trusted ones."""
    for batch in batches:
        half = batch.column("digest").to_numpy() & 1
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
        for gram, row, n in _grams(batch.column("text"), np.ones(len(batch), bool)):
            starts = np.flatnonzero(np.diff(gram, prepend=-1))
            sums = [np.add.reduceat(n * (trusted[row] & (half[row] == h)), starts) if len(starts) else starts for h in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(gram[starts]), *map(pa.array, sums)], ["gram", "c0", "c1"])


def _planes(values: np.ndarray) -> bytes:
    """Small numbers as four runs of bytes, of which the higher ones are nearly all zero and compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


_PACKET = "part int, shard int, digests binary, grams binary, sizes binary, steps binary, counts binary"


def _pack(parts: int):
    """Each block's grams by shard, with the rows that hold them as steps from one to the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("digest").to_numpy()
            first_copy = np.zeros(len(batch), bool)
            first_copy[np.unique(digests, return_index=True)[1]] = True
            for gram, row, n in _grams(batch.column("text"), first_copy):
                shard = gram % SHARDS
                for s in np.unique(shard).tolist():
                    here = np.flatnonzero(shard == s)
                    g, rows = gram[here], row[here]
                    texts, at = np.unique(rows, return_inverse=True)
                    starts = np.flatnonzero(np.diff(g, prepend=-1))
                    steps = np.diff(at, prepend=0)
                    steps[starts] = at[starts]
                    part = int(digests[texts[0]]) % parts
                    values = [part, s, digests[texts].tobytes(), g[starts].tobytes(),
                              _planes(np.diff(starts, append=len(g))), _planes(steps), _planes(n[here])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], pa.int32() if isinstance(v, int) else pa.binary()) for v in values],
                        ["part", "shard", "digests", "grams", "sizes", "steps", "counts"])
    return run


def _add_up(packets: pa.Table, table: pa.Table) -> pa.Table:
    """Log probability and number of the grams of each text, as far as one shard has them."""
    order = np.argsort(table.column("gram").to_numpy())
    known = table.column("gram").to_numpy()[order]
    by_half = np.stack([table.column(name).to_numpy()[order] for name in ("p1", "p0")])  # a half is scored by the other
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]]
    for packet in packets.to_pylist():
        digests, sizes = np.frombuffer(packet["digests"], np.int64), _numbers(packet["sizes"])
        starts = np.cumsum(sizes) - sizes
        walked = np.cumsum(_numbers(packet["steps"]))
        before = walked[starts] - _numbers(packet["steps"])[starts]
        text = walked - np.repeat(before, sizes)
        place = np.repeat(np.searchsorted(known, np.frombuffer(packet["grams"], np.int64)), sizes)
        n = _numbers(packet["counts"])
        out[0].append(digests)
        out[1].append(np.bincount(text, n * by_half[digests[text] & 1, place], len(digests)))
        out[2].append(np.bincount(text, n, len(digests)))
    return pa.table(dict(zip(("digest", "total", "n"), map(np.concatenate, out))))


def gram_probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Log probability of each gram's last byte after the others: ``gram, p0, p1``.

    ``counts`` has ``gram, c0, c1``: grams of ``order`` bytes as numbers, with
    their counts in two sets of texts, for each of which there is a model.  A
    gram with count 0 gets what the shorter ones leave it.
    """
    spark = counts.sparkSession
    work = new_work_dir(spark, "quality")
    levels = {order: counts}
    for k in range(order, 0, -1):
        levels[k].write.parquet(f"{work}/{k}")
        levels[k] = spark.read.parquet(f"{work}/{k}")
        # Below the top, a gram counts by the number of bytes seen before it.
        levels[k - 1] = levels[k].groupBy((F.col("gram") % 256 ** (k - 1)).alias("gram")).agg(
            *(F.count_if(F.col(c) > 0).alias(c) for c in ("c0", "c1")))
    known = None
    for k in range(1, order + 1):
        frequencies = levels[k].agg(*(F.count_if(F.col(f"c{h}") == i).alias(f"n{h}{i}") for h in (0, 1) for i in (1, 2, 3, 4))).first()
        cut = {h: _discount(F.col(f"c{h}"), [max(frequencies[f"n{h}{i}"], 1) for i in (1, 2, 3, 4)]) for h in (0, 1)}
        history = F.shiftright("gram", 8).alias("history")
        cuts = levels[k].select("gram", history, (F.col("gram") % 256 ** (k - 1)).alias("ending"), "c0", "c1",
                                cut[0].alias("d0"), cut[1].alias("d1"))
        totals = cuts.groupBy("history").agg(*(F.sum(f"{x}{h}").alias(f"{x}{h}_all") for x in "cd" for h in (0, 1)))
        joined = cuts.join(totals, "history")
        joined = joined.join(known, "ending") if known else joined.withColumns({"q0": F.lit(1 / 256), "q1": F.lit(1 / 256)})
        p = [F.when(F.col(f"c{h}_all") > 0, (F.col(f"c{h}") - F.col(f"d{h}") + F.col(f"d{h}_all") * F.col(f"q{h}")) / F.col(f"c{h}_all"))
             .otherwise(F.col(f"q{h}")) for h in (0, 1)]
        known = joined.select(F.col("gram").alias("ending"), p[0].alias("q0"), p[1].alias("q1"))
    return known.select(F.col("ending").alias("gram"), F.log("q0").alias("p0"), F.log("q1").alias("p1"))


def _discount(count: Column, n: list[int]) -> Column:
    """What a count gives up to unseen grams, from how many grams were seen once, twice, three and four times."""
    y = n[0] / (n[0] + 2 * n[1])
    d = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
    return F.when(count == 0, 0.0).when(count == 1, d[0]).when(count == 2, d[1]).otherwise(d[2])


def _digest() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _with_trust(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, text, digest, trusted``: every label on a trusted document calls it good and not toxic."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("toxic").alias("t")).where("q = 1 AND t = 0")
    good = good.select("doc_id", F.lit(True).alias("good"))
    if labels.count() <= MAX_SENT_IDS:
        good = F.broadcast(good)
    return documents.select("doc_id", "lang", "text", _digest().alias("digest")).join(good, "doc_id", "left").select(
        "doc_id", "lang", "text", "digest", F.coalesce("good", F.lit(False)).alias("trusted"))


def text_perplexities(texts: DataFrame) -> DataFrame:
    """Perplexity per byte of each distinct text of ``text, digest, trusted``: ``digest, perplexity, grams``.

    Texts of fewer than four bytes have none and are left out.
    """
    spark = texts.sparkSession
    path = f"{new_work_dir(spark, 'quality')}/probabilities"
    counts = (texts.select("text", "digest", "trusted").mapInArrow(_count, "gram long, c0 long, c1 long")
              .groupBy("gram").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1")))
    gram_probabilities(counts).write.parquet(path)
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // SHARDS)
    table = spark.read.parquet(path).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), (F.col("gram") % SHARDS).cast("int").alias("shard"), "gram", "p0", "p1")
    packets = texts.select("text", "digest").mapInArrow(_pack(parts), _PACKET)
    sums = packets.groupBy("part", "shard").cogroup(table.groupBy("part", "shard")).applyInArrow(
        _add_up, "digest long, total double, n double")
    return sums.groupBy("digest").agg(F.exp(-F.sum("total") / F.sum("n")).alias("perplexity"), F.sum("n").alias("grams"))


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, accepted``, one row per row of ``documents`` (``doc_id, text, lang``).

    ``labels`` (``doc_id, quality, toxic``) names the trusted documents.
    Null counts as a language.  A text of fewer than four bytes, or null, has no
    perplexity and is accepted, and so is every document of a language with
    hardly any trusted texts.
    """
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'quality')}/scored"
    texts = _with_trust(documents, labels)
    scores = text_perplexities(texts)
    texts.select("doc_id", "lang", "digest", "trusted").join(scores, "digest", "left").write.parquet(path)
    scored = spark.read.parquet(path)
    medians = scored.where("trusted AND perplexity IS NOT NULL").groupBy(F.col("lang").alias("_lang")).agg(
        F.count("*").alias("n"), F.percentile_approx("perplexity", 0.5, 100_000).alias("median")).where(F.col("n") >= MIN_FOR_MEDIAN)
    # One row per language is sent to every task.
    placed = scored.join(F.broadcast(medians), F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn(
        "distance", F.log(F.col("perplexity") / F.col("median")) * F.sqrt("grams"))
    quantile = F.percentile_approx("distance", ACCEPTED_QUANTILE, 100_000).alias("own_limit")
    trusted = placed.where("trusted AND distance IS NOT NULL")
    overall = trusted.agg(quantile).first()["own_limit"]
    limits = trusted.where(F.col("n") >= MIN_FOR_QUANTILE).groupBy(F.col("lang").alias("_limit_lang")).agg(quantile)
    limit = F.coalesce("own_limit", F.lit(overall).cast("double"))
    accepted = F.coalesce(F.col("distance") <= limit, F.lit(True))
    return placed.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("_limit_lang")), "left").select(
        "doc_id", "lang", "perplexity", accepted.alias("accepted"), "digest")


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the model accepts, with their columns."""
    # As one column, the documents' own columns can't clash with those added.
    rows = documents.select(F.struct("*").alias("row"), "lang", _digest().alias("digest"))
    rejected = classify_quality(documents, labels).where("NOT accepted").select("digest", "lang").distinct()
    same = (rows["digest"] == rejected["digest"]) & rows["lang"].eqNullSafe(rejected["lang"])
    return rows.join(rejected, same, "left_anti").select("row.*")
