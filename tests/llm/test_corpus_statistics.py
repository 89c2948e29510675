"""Source divergence, prefix trie and language-model scores against brute force."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import interpolation, prefix_trie, source_divergence

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def brute_force_divergence(rows, top):
    counts, in_documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        in_documents[lang or ""].update(set(terms))
    distance = lambda p, q: (p - q) ** 2 // q
    out = []
    for lang in in_documents:
        kept = [t for t, n in in_documents[lang].items() if n >= 3]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        found = {source: c for (name, source), c in counts.items() if name == lang}
        p, q = {s: shares(c) for s, c in found.items()}, shares(sum(found.values(), Counter()))
        for s in found:
            pairs = [(-sum(distance(p[s][t], p[o][t]) for t in kept), o.encode()) for o in found if o != s]
            terms = [(-distance(p[s][t], q[t]), t.encode()) for t in kept if found[s][t] and p[s][t] > q[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(out)


def test_source_divergence(spark, documents, no_documents, monkeypatch):
    monkeypatch.setattr(source_divergence, "TOP_TERMS", 7)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 20)
    sources = F.when(F.length("text") % 3 == 0, "a").when(F.length("text") % 3 == 1, "b").when(F.length("text") > 100, "日本")
    table = documents.withColumn("source", sources).unionByName(documents.limit(3).withColumn("source", F.lit("c")))
    copied = table.unionByName(table.where("doc_id IN (1, 4)").withColumn("source", F.lit("copies")))
    copied = copied.unionByName(copied).withColumns({"n": F.lit("x"), "term": F.lit("x"), "copies": F.lit("x")})
    for part in (copied, table.where("doc_id = 8"), no_documents.withColumn("source", F.lit("a"))):
        rows = part.select("text", "lang", "source").collect()
        assert sorted(map(tuple, source_divergence.source_divergence(part).collect())) == brute_force_divergence(rows, 7)


def brute_force_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return {(min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node],
             saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, inside in members.items()}


def test_prefix_trie(spark, monkeypatch):
    # Made-up turns, told apart by a letter.
    texts = {5: "aab", 6: "aab", 7: "aac", 8: "b", 9: "", 10: "aa", -3: "", 11: "bcdefgh", 12: "xyz", 100: "é" * 40, 101: "é" * 39, 13: "ab"}
    conversations = {c: [("user" if i % 2 else "assistant", t * 3) for i, t in enumerate(turns)] for c, turns in texts.items()}
    conversations[14] = [("", ""), ("", "")]
    rows = [(c, i - 1 if i else None, r, t, "x", 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows = [(c, i, r or None, t or None, x, y) for c, i, r, t, x, y in rows] + [(None, 0, "user", "no conversation", "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, node STRING, depth INT").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5]], "conv_id BIGINT")
    expected = brute_force_trie(conversations)
    found = prefix_trie.prefix_trie(turns, ids).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    # A sketch that proves nothing, and one that is wrong about some, send more through the exact step.
    for proven in (lambda sketch, keys: np.zeros(len(keys), bool),
                   lambda sketch, keys, exact=prefix_trie.proves_single: exact(sketch, keys) & (keys % 3 == 0)):
        monkeypatch.setattr(prefix_trie, "proves_single", proven)
        assert set(map(tuple, prefix_trie.prefix_trie(turns, ids).collect())) == expected


def test_prefix_trie_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    assert prefix_trie.prefix_trie(turns).count() == 0
    ids = spark.createDataFrame([(4,), (3,)], "conv_id BIGINT")
    assert set(map(tuple, prefix_trie.prefix_trie(turns, ids).collect())) == brute_force_trie({3: [], 4: []})


def tokens(text):
    return re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + ["<end>"]


def test_scores_follow_the_mixture(documents, no_documents, monkeypatch):
    weights = np.random.default_rng(1).dirichlet([1, 1, 1], interpolation.CONTEXT_BUCKETS + 1)
    weights[-1] = 0, 0.7, 0.3
    monkeypatch.setattr(interpolation, "learned_weights", lambda cells: weights)
    monkeypatch.setattr(interpolation, "SHARD_TOKENS", 500)
    training = F.col("doc_id") % 3 != 0
    rows = [(r.doc_id, tokens(r.text), r.doc_id is not None and r.doc_id % 3 != 0) for r in documents.collect()]
    words, pairs = Counter(), Counter()
    for _, text, trains in rows:
        if trains:
            words.update(text)
            pairs.update(zip(["<start>", *text], text))
    n, texts = sum(words.values()), sum(trains for *_, trains in rows)
    context = lambda w: texts if w == "<start>" else words[w]

    def p(before, word):
        seen = context(before)
        pair, single, equal = weights[int(math.log2(seen)) if seen else -1]
        return pair * pairs[before, word] / max(seen, 1) + single * words[word] / n + equal / (len(words) + 1)

    expected = [(str(i), not trains, len(text), sum(words[w] > 0 for w in text), n,
                 round(sum(math.log10((words[w] + 1) / (n + len(words) + 1)) for w in text), 6),
                 round(sum(math.log10(p(*x)) for x in zip(["<start>", *text], text)), 6)) for i, text, trains in rows]
    got = interpolation.score_documents(documents, training).collect()
    assert sorted((str(r[0]), *r[1:5], round(r[5], 6), round(r[6], 6)) for r in got) == sorted(expected)
    assert interpolation.score_documents(no_documents, training).count() == 0
    untrained = interpolation.score_documents(documents, F.lit(None).cast("boolean")).collect()
    assert len(untrained) == len(rows) and all(r.score == r.base_score == 0 and r.n_known == 0 for r in untrained)


def test_scores_of_unseen_texts_beat_word_counts(spark, small_tables):
    """Made for prediction, the mixture is better than word counts at texts it hasn't seen."""
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    got = interpolation.score_documents(documents, F.col("doc_id") % 5 != 0).where("held_out")
    total = got.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert total[0] > total[1] + 0.2 * total[2]


def test_weights_are_those_of_the_likeliest_mixture():
    steps = lambda ratio: round(math.log(ratio) / interpolation.RATIO_STEP)
    cells = np.array([[3, steps(50), steps(2), 70], [3, -9999, steps(2), 20], [3, -9999, -9999, 10], [-1, -9999, steps(2), 5]])
    weights = interpolation.learned_weights(cells)
    assert np.allclose(weights.sum(axis=1), 1) and weights[-1, 0] == 0 and np.array_equal(weights[3], weights[4])
    r = np.exp(cells[:3, 1:3] * interpolation.RATIO_STEP) * (cells[:3, 1:3] > -9999)
    likelihood = lambda w: (np.log(r @ w[:2] + w[2]) * cells[:3, 3]).sum() + np.log(w[2])
    grid = [np.array([a, b, 100 - a - b]) / 100 for a in range(100) for b in range(100 - a)]
    assert likelihood(weights[3]) >= max(map(likelihood, grid)) - 1e-3
