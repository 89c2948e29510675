"""Secret scan: fixed credential patterns, plus values that would be costly to guess.

Three patterns find assigned secrets, access keys and long hexadecimal
strings.  Other values in a credential context (``pwd: ...``, ``passphrase is
...``) count as secrets when guessing them would take many tries.  The number
of guesses is the cheapest way to spell the value as a chain of common words,
dates, repeats, keyboard walks and brute-force characters, found by dynamic
programming.  Words rank by how often the documents use them.  ``password: changeme`` is cheap and stays out; ``pwd: vR7$kq!x2``
is not.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import new_work_dir

KINDS = ("assign", "access", "hex", "guess")
#: A context value is a secret from 10 to this power guesses on.
MIN_GUESSES_LOG10 = 8.0

#: Words that people and examples use in passwords, most common first.
COMMON_WORDS = (
    "password pass admin user test example secret changeme default welcome login master letmein root guest demo "
    "hello love monkey dragon sunshine princess football baseball shadow superman batman trustno qwerty abc "
    "your my the key token value none null true false string here enter insert placeholder dummy sample foo bar "
    "summer winter spring autumn monday friday january june july august server system public private service "
    "access account office company money freedom computer internet michael jennifer jordan hunter ranger harley "
    "thomas robert daniel andrew charlie george joshua matthew ashley jessica nicole hannah purple orange yellow "
    "silver golden ginger pepper cookie cheese coffee banana flower tiger eagle falcon phoenix thunder lightning"
).split()
#: Words of the documents that are ranked, the most frequent ones; they are sent to every task.
VOCABULARY_SIZE = 100_000
#: Lengths of ranked words.
SHORTEST_WORD, LONGEST_WORD = 3, 24
#: Digits and signs that stand for letters.
_LEET = str.maketrans("0134578@$!", "oleastbasi")
_WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb6yhn")
_NEXT_KEYS = {row[i:i + 2] for line in _WALKS for row in (line, line[::-1]) for i in range(len(row) - 1)}
_DATE = re.compile(
    r"(?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0?[1-9]|[12]\d|3[01])[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:19|20)\d\d|(?:19|20)\d\d", re.ASCII)
_REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.DOTALL)

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CONTEXT = re.compile(
    r"""(?i:password|passwd|passphrase|pwd|secret|token|api_?key|credential|bearer)["']?"""
    r"""(?:\x20*[:=]\x20*|\x20+(?i:is)\x20+)["']?([^\s"'<>,;]{6,})""", re.ASCII)
_CONTEXT_WORDS = ("passw", "passphrase", "pwd", "secret", "token", "apikey", "api_key", "credential", "bearer")


def word_ranks(words: list[str] = ()) -> dict[str, int]:
    """Ranks of :data:`COMMON_WORDS` and of ``words``, both most common first; the better one counts."""
    ranks = {word: rank for rank, word in enumerate(words, 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for rank, word in enumerate(COMMON_WORDS, 1)}


def frequent_words(documents: DataFrame) -> list[str]:
    """The words of a to z that stand in most places of ``text``, most frequent first: :data:`VOCABULARY_SIZE` at most.

    Counts are grouped in steps of some 5%, and whole steps are taken, so no
    more than the result comes to the driver.
    """
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'secrets')}/words"
    word = F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")
    (documents.select(word).where(F.length("word").between(SHORTEST_WORD, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))
     .withColumn("step", F.floor(14 * F.log2("n"))).write.parquet(path))
    counts = spark.read.schema("word STRING, n LONG, step LONG").parquet(path)
    taken, lowest = 0, math.inf
    for step, words in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        taken += words
        if taken > VOCABULARY_SIZE:
            break
        lowest = step
    found = counts.where(F.col("step") >= lowest).collect() if lowest < math.inf else []
    return [row.word for row in sorted(found, key=lambda row: (-row.n, row.word))]


def guesses_log10(value: str, ranks: dict[str, int] | None = None) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` needs.  Linear in its length."""
    ranks = word_ranks() if ranks is None else ranks
    lower = value.lower()
    plain = lower.translate(_LEET) if len(lower) == len(value) else value
    arcs: dict[int, list[tuple[int, float]]] = {}
    for m in _DATE.finditer(value):
        arcs.setdefault(m.start(), []).append((m.end(), 2.1 if len(m[0]) == 4 else 4.6))
    for m in _REPEAT.finditer(value):
        count = len(m[0]) // len(m[1])
        arcs.setdefault(m.start(), []).append((m.end(), len(m[1]) + math.log10(count)))
    walk = 0
    for i in range(1, len(lower) + 1):
        if i < len(lower) and lower[i - 1:i + 1] in _NEXT_KEYS:
            continue
        if i - walk >= 3:
            arcs.setdefault(walk, []).append((i, 2.0 + math.log10(i - walk)))
        walk = i
    best = [math.inf] * (len(value) + 1)
    best[0] = 0.0
    for i in range(len(value)):
        here = best[i]
        best[i + 1] = min(best[i + 1], here + 1.0)
        for end, cost in arcs.get(i, ()):
            best[end] = min(best[end], here + cost)
        for end in range(i + SHORTEST_WORD, min(i + LONGEST_WORD, len(value)) + 1):
            rank = ranks.get(plain[i:end])
            if rank:
                changed = value[i:end] != plain[i:end]
                best[end] = min(best[end], here + math.log10(rank + 1) + 0.5 * changed)
    return best[-1]


def secret_spans(text: str, ranks: dict[str, int] | None = None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret in ``text``, sorted; ``kind`` indexes :data:`KINDS`."""
    lower = text.lower()
    spans = []
    in_context = any(word in lower for word in _CONTEXT_WORDS)
    if in_context:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if in_context:
        known = sorted(spans)
        for m in _CONTEXT.finditer(text):
            start, end = m.span(1)
            if not any(s < end and start < e for s, _, e in known) and guesses_log10(m[1], ranks) >= MIN_GUESSES_LOG10:
                spans.append((start, 3, end))
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = word_ranks(words.value)
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in ("n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans")}
            for value in batch.column("text"):
                spans = secret_spans(value.as_py() or "", ranks)
                for kind, name in enumerate(("n_assign", "n_access", "n_hex", "n_guess")):
                    rows[name].append(sum(k == kind for _, k, _ in spans))
                rows["base_sha256"].append(hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest())
                rows["spans"].append(_listed(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, pa.int64() if name[:2] == "n_" else pa.string())
                                           for name, v in rows.items())], ["doc_id", *rows])
    return run


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in each document's whole text, one row per input row.

    Returns ``doc_id``, the spans found per kind (``n_assign, n_access, n_hex,
    n_guess``), ``spans`` as ``kind:start:end`` in code points with the end
    exclusive, ordered by start and kind, and ``base_sha256``, the digest of
    that list without guessed values.  A null or empty text has no spans.
    """
    words = documents.sparkSession.sparkContext.broadcast(frequent_words(documents))
    return documents.select("doc_id", "text").mapInArrow(
        _scan(words), "doc_id long, n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string")
