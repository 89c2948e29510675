"""Exact and near duplicates and repeated passages against brute force."""

import glob
import hashlib
import re
import time

from pyspark.sql import functions as F

from loglens.llm import decontamination, exact_dedup, ngram_join, quality, repeated_passages
from loglens.llm.components import connected_components
from loglens.session import new_work_dir


def index(spark, name):
    return exact_dedup.DigestIndex(spark, name, new_work_dir(spark, name), buckets=4)


def test_exact_duplicates(spark, documents, no_documents):
    digests = index(spark, "exact_test")
    normal = lambda t: hashlib.sha256(re.sub("[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    rows = [(r.doc_id, normal(r.text)) for r in documents.collect()]
    groups = {}
    for doc_id, digest in rows:
        groups.setdefault(digest, []).append(doc_id)
    smallest = {d: min((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    first = digests.add(documents)
    got = first.collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == sorted(
        (str(i), str(smallest[d]), len(groups[d]), d) for i, d in rows)
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.kept_documents(documents, first)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert digests.add(no_documents).count() == 0

    later = spark.createDataFrame([(0, "one two"), (100, "new text")], "doc_id BIGINT, text STRING")
    assert {(r.doc_id, r.keep_id, r.kept) for r in digests.add(later).collect()} == {(0, 8, False), (100, 100, True)}
    assert digests.rows().count() == len(groups) + 1


def brute_force_classes(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = lambda k: min((rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0] is not None), default=None)
    return sorted((str(r[0]), len(s), str(ids(k))) for r, s, k in zip(rows, sets, label))


def test_near_duplicates(spark, documents, no_documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    got = ngram_join.near_duplicate_classes(documents)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got.collect()) == brute_force_classes(rows)
    assert ngram_join.one_of_each_class(documents, got).columns == documents.columns
    assert ngram_join.near_duplicate_classes(no_documents).count() == 0


def test_near_duplicates_in_several_blocks(spark, monkeypatch):
    """A class that is larger than a block, whose members link only to some of the others."""
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 8)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(f"edit{n}" if i in (n % 50, (n * 3) % 50) else w for i, w in enumerate(words)) for n in range(40)]
    rows = [*enumerate(texts), (90, "something else entirely that stands alone here")]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in ngram_join.near_duplicate_classes(df).collect())
    assert got == brute_force_classes(rows)


def test_only_neighbours_in_a_chain_are_compared(spark, monkeypatch):
    """In a long chain each text shares a third of its words with the next, but no two are near duplicates."""
    passage = lambda k: " ".join(f"p{k}w{i}" for i in range(40))
    rows = [(k, " ".join(passage(j) for j in (k, k + 1, k + 2))) for k in range(300)]
    compared, multiply = [], ngram_join.candidate_blocks

    def recorded(rare):
        blocks, pairs = multiply(rare)
        ends = pairs.join(blocks.toDF("a", "first"), "first").join(blocks.toDF("b", "second"), "second").where("a < b OR first <> second")
        grams = {r.node for r in rare.collect()}
        compared.append((len(grams), ends.count()))
        return blocks, pairs

    monkeypatch.setattr(ngram_join, "candidate_blocks", recorded)
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    assert all(r.doc_id == r.component_id for r in ngram_join.near_duplicate_classes(df).collect())
    n, pairs = compared[0]
    assert n > 250 and 0 < pairs < 20 * n  # of some 45,000


def test_columns_named_like_those_that_are_added(spark, documents):
    clashing = documents.withColumns({c: F.lit(1) for c in ("_id", "_key", "_digest", "_lang", "digest", "node", "row", "kept", "text_sha256")})
    kept = exact_dedup.kept_documents(clashing, index(spark, "clash_test").add(clashing))
    assert kept.columns == clashing.columns and 0 < kept.count() < clashing.count()
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id BIGINT, quality INT, toxic INT")
    accepted = quality.accepted_documents(clashing, labels)
    assert accepted.columns == clashing.columns and accepted.count() == clashing.count()
    classes = ngram_join.near_duplicate_classes(clashing)
    assert ngram_join.one_of_each_class(clashing, classes).columns == clashing.columns
    leaks = spark.createDataFrame([(1,), (None,)], "doc_id BIGINT")
    clean = decontamination.clean_documents(clashing, leaks)
    assert clean.columns == clashing.columns and {r.doc_id for r in clean.collect()} == {*range(2, 15)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a BIGINT, b BIGINT")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in disk.localDirs() for f in glob.glob(f"{folder.getPath()}/*/shuffle_*")}


def test_repeated_passages_leave_no_shuffle_files_between_steps(spark, documents):
    before = shuffle_files(spark)
    cut = repeated_passages.remove_repeated_passages(documents)
    until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert cut.count() == documents.count()


def test_repeated_passages(documents, no_documents):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    expected = []
    for doc_id, data in rows:
        before = b"\n\0".join(t for i, t in rows if i is not None and (doc_id is None or i < doc_id))
        covered = bytearray(len(data))
        for k in range(len(data) - 49):
            if data[k:k + 50] in before:
                covered[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, c in zip(data, covered) if not c)
        expected.append((str(doc_id), len(data), len(data) - len(kept), len(re.findall(b"\1+", bytes(covered))), kept))
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(expected)
    assert repeated_passages.remove_repeated_passages(no_documents).count() == 0
