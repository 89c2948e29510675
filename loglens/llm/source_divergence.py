"""How far the sources of a language differ in their use of words.

1. Texts that are equal within a language are collapsed into one row with the
   number of copies in each source, so every distinct text is tokenized once.
   Its counts are multiplied by the copies.
2. Each task adds up term counts by source before it sends them on.
3. Two sources are compared term by term only where both use a term.  What the
   other terms add follows from each source's own distribution of counts, as a
   term that a source lacks has the same share whichever it is.

All arithmetic is on whole numbers.  A share is given in billionths, with one
added to every count, and rounded down, and then one more is added: it is never 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import new_work_dir

#: Documents of a language that a term must stand in.
MIN_DOCUMENTS = 3
#: Terms listed for each source, those that set it apart most.
TOP_TERMS = 200
SHARE_UNIT = 1_000_000_000
#: Different terms that a task adds up before it sends their counts on.
HELD_TERMS = 500_000

#: Letters and all bytes of other scripts are kept, A to Z as a to z; everything else separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents by language, source and term; the empty term stands for the source itself."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def sums() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, documents) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(found)), pa.repeat(source, len(found)), pa.array(list(found), pa.binary()).cast(pa.string()),
                 pa.array(list(found.values()), pa.int64()), pa.array(list(map(documents.__getitem__, found)), pa.int64())],
                ["lang", "source", "term", "n", "documents"])
        counts.clear()

    held = 0
    for batch in batches:
        lang, text, copies = (batch.column(name) for name in ("lang", "text", "copies"))
        for i in range(len(batch)):
            terms, sources = text[i].as_py().encode().translate(_TERM_BYTES).split(), copies[i].as_py()
            several = Counter(terms) if len(sources) > 1 or sources[0]["n"] > 1 else None
            for copy in sources:
                key = lang[i].as_py(), copy["source"]
                found, documents = counts.setdefault(key, (Counter({b"": 0}), Counter()))
                held -= len(found)
                if several is None:
                    found.update(terms)
                    documents.update(set(terms))
                else:
                    for term, n in several.items():
                        found[term] += n * copy["n"]
                        documents[term] += copy["n"]
                held += len(found)
            if held > HELD_TERMS:
                yield from sums()
                held = 0
    yield from sums()


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, lang_n``: occurrences of each term in a source, and in all of its language.

    Terms in fewer than :data:`MIN_DOCUMENTS` documents of a language are left
    out.  Each source also has a row with the empty term.  Null text, language
    and source count as empty.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    text = ["lang", "digest", "digest_2"]
    texts = texts.withColumns({"digest": F.xxhash64("text"), "digest_2": F.xxhash64(F.lit("2"), "text")})
    # A text has one entry for each source, however many copies there are.
    copies = texts.groupBy(*text, "source").agg(F.count("*").alias("n")).groupBy(*text).agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    distinct = texts.groupBy(*text).agg(F.any_value("text").alias("text")).join(copies, text)
    counted = distinct.select("lang", "text", "copies").mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long")
    # Tasks have added up their own terms, so these few rows a term are dealt out once for both sums.
    by_source = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    in_language = Window.partitionBy("lang", "term")
    both = by_source.withColumns({"lang_n": F.sum("n").over(in_language), "documents": F.sum("documents").over(in_language)})
    return both.where((F.col("documents") >= MIN_DOCUMENTS) | (F.col("term") == "")).drop("documents")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SHARE_UNIT * (n + 1) / (total + terms))``; null without terms."""
    shared = (n + 1).cast("decimal(20,0)") * F.lit(SHARE_UNIT)
    return 1 + F.call_function("div", shared, F.nullif(total + terms, F.lit(0)).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    """How much a term's share ``p`` differs from the expected ``q``: ``floor((p - q)^2 / q)``."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(documents: DataFrame) -> DataFrame:
    """What sets each source of a language apart: ``lang, source, part, item, value, rank``.

    ``documents`` has ``text, lang, source``; repeated rows count as often as
    they stand there.  Rows with part ``pair`` compare a source with each other
    one of its language, by the sum of the distances of all terms.  Rows with
    part ``term`` list the terms that a source uses more than its language
    does, at most :data:`TOP_TERMS`.  Ranks go from the largest value down, and
    equal values by item.  Terms in fewer than :data:`MIN_DOCUMENTS` documents
    of a language are left out.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "divergence")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    counts = written(term_counts(documents), "counts")
    entries = counts.where("term <> ''")
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    kept = entries.select("lang", "term", "lang_n").distinct()
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    none = F.lit(0).cast("long")
    sources = written(
        counts.where("term = ''").select("lang", "source").join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", *(F.coalesce(c, none).alias(c) for c in ("terms", "lang_total", "total", "used")))
        .withColumn("absent", _share(none, F.col("total"), F.col("terms"))), "sources")
    shares = written(
        entries.join(sources, ["lang", "source"])
        .select("lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"), "absent"), "shares")

    telling = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           _distance(F.col("p"), F.col("q")).alias("value"))
    pairs = _compare_sources(shares, sources).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(telling).where(F.col("rank") <= TOP_TERMS).unionByName(ranked(pairs))


def _compare_sources(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, other, value``: the distances of all terms between two sources, added up."""
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))
    one = sources.select("lang", "source", "terms", "used", F.col("absent").alias("p0"))
    other = sources.select("lang", F.col("source").alias("other"), F.col("used").alias("other_used"), F.col("absent").alias("q0"))
    pairs = one.join(other, "lang").where("source <> other")

    # A source's terms by share: so many terms have it.  They are compared as if the other source lacked them.
    spread = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    absent = sources.select("lang", F.col("source").alias("other"), F.col("absent").alias("lacking"))
    against = spread.join(absent, "lang").where("source <> other")
    own = against.groupBy("lang", "source", "other").agg(
        F.sum(_distance(p, F.col("lacking")) * F.col("n")).alias("own_terms"),
        F.sum(_distance(F.col("lacking"), p) * F.col("n")).alias("expected"))
    theirs = own.select("lang", F.col("source").alias("other"), F.col("other").alias("source"), F.col("expected").alias("other_terms"))

    left = shares.select("lang", "term", "source", "p", F.col("absent").alias("p0"))
    right = shares.select("lang", "term", F.col("source").alias("other"), F.col("p").alias("q"), F.col("absent").alias("q0"))
    both = left.join(right, ["lang", "term"]).where("source <> other").groupBy("lang", "source", "other").agg(
        F.count("*").alias("shared"), F.sum(_distance(p, q) - _distance(p, q0) - _distance(p0, q)).alias("correction"))

    keys = ["lang", "source", "other"]
    found = pairs.join(own.drop("expected"), keys, "left").join(theirs, keys, "left").join(both, keys, "left")
    value = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    neither = F.col("terms") - F.col("used") - F.col("other_used") + value("shared")
    return found.select(*keys, (value("own_terms") + value("other_terms") + value("correction")
                                + F.coalesce(neither * _distance(p0, q0), F.lit(0).cast("long"))).alias("value"))
