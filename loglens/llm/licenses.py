"""License scan by diagonal voting.

Every pair of neighbouring words of a document is hashed and joined to the
places where a license template holds the same pair.  A hit votes for the
diagonal ``word position - template position``: a copy of the template puts its
votes on one diagonal, and a copy with a few words added or left out puts them
on neighbouring ones.  Short phrases must match in full.  For longer notices,
neighbouring diagonals are merged, and the span is verified: different word
pairs of the template must stand there, in its order, the last one among them.
Only DataFrame operations are used, and the templates are the one
broadcast table, a few hundred rows however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that name a license more closely.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}
#: Words that a copy of a notice may have on top of it, or lack: diagonals this far apart are merged.
DIAGONAL_GAP = 2
#: Word pairs that a copy of a notice may lack, as far as it keeps the share after it.  A word left out breaks two.
MAX_BROKEN_PAIRS, MIN_COVERAGE = 2, 0.7

_NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_END_OF_TEXT = "\n"


def words(text: Column) -> Column:
    """Lower-case words: runs of digits, a to z and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NON_WORD), "")


def template_pairs(spark: SparkSession) -> DataFrame:
    """``pair, template, at, pairs, label, phrase``: each word pair of each template, and an end-of-text mark."""
    rows = [F.struct(F.xxhash64(F.lit(_END_OF_TEXT)).alias("pair"), F.lit(-1).alias("template"), F.lit(0).alias("at"),
                     F.lit(0).alias("pairs"), F.lit("").alias("label"), F.lit(False).alias("phrase"))]
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        parts = text.split(" ")
        for at, pair in enumerate(zip(parts, parts[1:])):
            rows.append(F.struct(F.xxhash64(*map(F.lit, pair)).alias("pair"), F.lit(number).alias("template"),
                                 F.lit(at).alias("at"), F.lit(len(parts) - 1).alias("pairs"),
                                 F.lit(label).alias("label"), F.lit(text in PHRASES).alias("phrase")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licenses named in each document's whole text.

    Returns one row per input row: ``doc_id, n_words, n_base, first_word,
    last_word, base_labels, labels, score``.  ``n_base`` counts the places of
    the short phrases; ``first_word`` and ``last_word`` are the smallest and
    largest word at which one starts, null without any.  ``labels`` adds the
    notices.  ``score`` is the largest covered share of any template found, 0
    without any.  A null or empty text has no words and no labels.
    """
    split = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("w"))
    pairs = F.zip_with("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    # The position of the closing mark is the number of words, so texts without a hit keep a row as well.
    marked = F.concat(pairs, F.array(F.xxhash64(F.lit(_END_OF_TEXT))))
    hits = (
        split.select("row", "doc_id", F.posexplode(marked).alias("position", "pair"))
        .join(F.broadcast(template_pairs(documents.sparkSession)), "pair")
        .select("row", "doc_id", "template", "label", "phrase", "pairs", "at",
                (F.col("position") - F.col("at")).alias("diagonal"))
    )
    # Which pairs of a template stand on a diagonal is a set of bits.
    diagonals = (
        hits.repartition("row").groupBy("row", "doc_id", "template", "label", "phrase", "pairs", "diagonal")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).alias("own"))
    )
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, DIAGONAL_GAP)
    merged = diagonals.withColumn("near", F.bit_or("own").over(near)).select(
        "row", "doc_id", "template", "label", "phrase", "pairs", F.col("diagonal").alias("start"),
        F.when(F.col("phrase"), F.col("own")).otherwise(F.col("near")).alias("held"))
    held = F.bit_count("held")
    coverage = held / F.greatest("pairs", F.lit(1))
    complete = F.when(F.col("phrase"), held == F.col("pairs")).otherwise(
        (held >= F.col("pairs") - MAX_BROKEN_PAIRS) & (coverage >= MIN_COVERAGE) & (F.getbit("held", F.col("pairs") - 1) == 1))
    found = (F.col("template") >= 0) & complete
    base = found & F.col("phrase")
    joined = lambda condition: F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")
    return merged.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template") < 0, F.col("start"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, coverage)), F.lit(0.0)).alias("score"),
    ).drop("row")
