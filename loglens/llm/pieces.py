"""SentencePiece encoding and decoding as shortest paths through a transducer.

The model is compiled once: the normaliser rewrites spaces to the word mark,
each piece is an arc that reads its characters and writes its id, and a
character that no piece starts with is an arc that writes its bytes.  Composed
with an input, this gives a lattice of positions, and the encoding is its
shortest path in the tropical semiring.

Weights follow the model's type.  In a unigram model an arc costs the piece's
negative log probability.  A BPE model defines its encoding by merges instead:
two neighbouring pieces are possible only if merging their characters leaves
these two.  Such pairs cost nothing and all others infinitely much, and exactly
one path of finite weight is left, the one that merging gives.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD_MARK = "▁"
#: Encoded words that a Python worker remembers before it starts over.
CACHED_WORDS = 300_000
#: Log probability of a character without a piece in a unigram model.
UNKNOWN_SCORE = -100.0
#: Below every score: two symbols that make no piece.
NEVER = -math.inf


class PieceTransducer(dict):
    """Maps a word to its piece ids; as a dict it remembers those it has encoded."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        super().__init__()
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models whose normaliser keeps the text are supported")
        self.prefix = WORD_MARK if spec.normalizer_spec.add_dummy_prefix else ""
        self.merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(vocabulary.vocab_size())
        self.byte_ids = {int(vocabulary.id_to_piece(i)[3:5], 16): i for i in numbers if vocabulary.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("only models with byte fallback are supported")
        plain = [i for i in numbers if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i)
                                            or vocabulary.is_unused(i))]
        self.ids = {vocabulary.id_to_piece(i): i for i in plain}
        self.scores = {piece: vocabulary.get_score(i) for piece, i in self.ids.items()}
        self.arcs: dict = {}  # by first character, then by second, and so on; a piece stands under ""
        for piece in self.ids:
            state = self.arcs
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = piece
        self.output = [b""] * len(numbers)
        for piece, i in self.ids.items():
            self.output[i] = piece.replace(WORD_MARK, " ").encode()
        for byte, i in self.byte_ids.items():
            self.output[i] = bytes([byte])
        # Where no arc spans the start of a word, a line break or the end of a run of letters, paths are found piecemeal.
        has = lambda pattern: any(re.search(pattern, piece) for piece in self.ids)
        tied = "_" + "".join({m[0] for piece in self.ids for m in re.finditer(r"[^\W_](?=[\W_])", piece)})
        letter, sign = rf"[^\W{tied}]", f"(?:[^\\w{WORD_MARK}\n]|[{tied}])"
        if has(f"[^{WORD_MARK}]{WORD_MARK}|\n"):
            self.words = re.compile(r"(?s).+")
        elif has(letter + sign):
            self.words = re.compile(f"{WORD_MARK}*[^{WORD_MARK}\n]+|{WORD_MARK}+|\n")
        else:
            self.words = re.compile(f"{WORD_MARK}*{sign}*{letter}+|{WORD_MARK}*{sign}+|{WORD_MARK}+|\n")
        self.apart: dict[tuple[str, str], bool] = {}
        self.grown: dict[str, tuple[list, list]] = {}

    def edges(self, piece: str) -> tuple[list, list]:
        """How a piece's outer symbols grow while its characters are merged, best-scored pair first.

        Two lists of ``(symbol, score of the merge that replaces it)``: for the
        last symbol, and for the first.  Both are empty for a piece that merging
        never makes.
        """
        parts, last, first = list(piece), [], []
        while len(parts) > 1:
            score, i = max((self.scores.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == NEVER:
                return [], []
            if -i + 2 == len(parts):
                last.append((parts[-1], score))
            if i == 0:
                first.append((parts[0], score))
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]
        return [*last, (piece, NEVER)], [*first, (piece, NEVER)]

    def stays_apart(self, before: str, piece: str) -> bool:
        """Whether merging the characters of two neighbouring pieces leaves these two.

        They join when the symbols at their seam make a piece that scores above
        what either side merges next; of equals the leftmost goes first.
        """
        if len(self.apart) > 4 * CACHED_WORDS:
            self.apart.clear()
        for part in (before, piece):
            if part not in self.grown:
                self.grown[part] = self.edges(part)
        left, right = self.grown[before][0] if before else [("", NEVER)], self.grown[piece][1]
        i = j = 0
        apart = bool(right)
        while apart:
            (a, next_left), (b, next_right) = left[i], right[j]
            seam = self.scores.get(a + b, NEVER) if a else NEVER
            if seam > next_left and seam >= next_right:
                apart = False
            elif next_left == next_right == NEVER:
                break
            elif next_left >= next_right:
                i += 1
            else:
                j += 1
        self.apart[before, piece] = apart
        return apart

    def path(self, word: str) -> list[str]:
        """Pieces along the shortest path; a character without a piece stands for itself."""
        apart, merges = self.apart, self.merges
        last: list[str | None] = [""] + [None] * len(word)
        weight = [0.0] + [math.inf] * len(word)
        for start, before in enumerate(last):
            if before is None or start == len(word):
                continue
            state = self.arcs
            for end in range(start, len(word)):
                state = state.get(word[end])
                if state is None:
                    break
                piece = state.get("")
                if piece is None:
                    continue
                if not merges:
                    total = weight[start] - self.scores[piece]
                    if total < weight[end + 1]:
                        weight[end + 1], last[end + 1] = total, piece
                elif last[end + 1] is None:
                    free = apart.get((before, piece))
                    if free or free is None and self.stays_apart(before, piece):
                        last[end + 1] = piece
            if word[start] not in self.ids and last[start + 1] is None:
                weight[start + 1], last[start + 1] = weight[start] - UNKNOWN_SCORE, word[start]
        pieces, end = [], len(word)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(chain.from_iterable(
            (self.ids[p],) if p in self.ids else [self.byte_ids[b] for b in p.encode()] for p in self.path(word)))
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        normal = (self.prefix if text else "") + text.replace(" ", WORD_MARK)
        return list(chain.from_iterable(map(self.__getitem__, self.words.findall(normal))))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


_compiled: dict[bytes, PieceTransducer] = {}


def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model file's contents, compiled once per process."""
    key = hashlib.sha256(model).digest()
    if key not in _compiled:
        _compiled[key] = PieceTransducer(model)
    return _compiled[key]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of each whole text: ``doc_id, n_tokens, token_ids, exact``, one row per input row.

    ``exact`` tells whether the ids decode to the text again.  They do unless
    it holds the word mark U+2581, which stands for a space.  A null or empty
    text has no tokens.  ``model_file`` is read here and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                encoded, exact = [], []
                for value in part.column("text"):
                    text = value.as_py() or ""
                    ids = transducer.encode(text)
                    exact.append(transducer.decode(ids) == text)
                    encoded.append(np.array(ids, dtype=np.int32))
                sizes = np.array([len(ids) for ids in encoded], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(encoded)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), lists, pa.array(exact)],
                                                 ["doc_id", "n_tokens", "token_ids", "exact"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, token_ids array<int>, exact boolean")
