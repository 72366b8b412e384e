"""The language of a text, from unigram models over a fixed public vocabulary.

Each language has a probability for every piece of a SentencePiece vocabulary.
The probability of a word is the sum over all ways to cut it into pieces (the
forward algorithm), not that of one best cut.  Models are learned by
expectation maximisation over the same lattices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.llm import words as W

# Documents per language that a model learns from, on average, chosen by the
# hash of their id.
TRAINING_DOCUMENTS = 800
ROUNDS = 4
# A longer word is scored in parts of this many bytes.
PART_BYTES = 40
# The least probability of a single byte; 40 of them stay within a double.
FLOOR = 1e-7
LONGEST_PIECE = 16
UNKNOWN = "und"

_LETTERS = W.byte_mask(bytes(b for b in range(0x80) if not (65 <= b < 91 or 97 <= b < 123)))
_START = b" "


def vocabulary(model_file: str) -> list[bytes]:
    """Pieces of letters in lower case; a space stands for the word-start marker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    fold, found = W.lower_ascii(), set()
    for i in range(model.vocab_size()):
        if model.is_byte(i) or model.is_control(i) or model.is_unknown(i):
            continue
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if len(piece) <= LONGEST_PIECE and all(_LETTERS[b] for b in piece[piece[:1] == _START:]):
            found.add(fold[np.frombuffer(piece, np.uint8)].tobytes())
    found |= {bytes([b]) for b in range(256) if _LETTERS[b]} | {_START}
    return sorted(found)


class Lattice:
    """All ways to cut some words into pieces."""

    def __init__(self, words: list[bytes] | np.ndarray, sizes: np.ndarray, pieces: np.ndarray):
        """``words``: their bytes end to end, each after a space; ``pieces``: sorted hashes."""
        self.sizes = sizes
        texts = W.Texts(words, np.array([0, len(words)]))
        whole = W.find_words(texts, np.ones(256, dtype=bool))
        start = np.cumsum(sizes) - sizes
        self.steps = []
        live = np.argsort(-sizes, kind="stable")
        self.order = live
        for end in range(1, int(sizes.max(initial=0)) + 1):
            live = live[: np.searchsorted(-sizes[live], -end, side="right")]
            edges = []
            for width in range(1, min(end, LONGEST_PIECE) + 1):
                at = start[live] + end - width
                keys = whole.parts(at, at + width)
                place = np.minimum(np.searchsorted(pieces, keys), len(pieces) - 1)
                known = pieces[place] == keys
                edges.append((width, live[known], place[known]))
            self.steps.append(edges)

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of each prefix of each word, per language."""
        ahead = np.zeros((len(self.steps) + 1, len(self.sizes), chance.shape[1]))
        ahead[0] = 1
        for end, edges in enumerate(self.steps, 1):
            for width, word, piece in edges:
                ahead[end, word] += ahead[end - width, word] * chance[piece]
        return ahead

    def whole(self, chance: np.ndarray) -> np.ndarray:
        """Log probability of each word, per language."""
        return np.log(self.forward(chance)[self.sizes, np.arange(len(self.sizes))])

    def expected(self, chance: np.ndarray, count: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``count`` of each word, per language."""
        ahead = self.forward(chance)
        behind = np.zeros_like(ahead)
        every = np.arange(len(self.sizes))
        behind[self.sizes, every] = count / ahead[self.sizes, every]
        used = np.zeros_like(chance)
        for end in range(len(self.steps), 0, -1):
            for width, word, piece in self.steps[end - 1]:
                part = behind[end, word] * chance[piece]
                behind[end - width, word] += part
                part = part * ahead[end - width, word]
                for k in range(chance.shape[1]):
                    used[:, k] += np.bincount(piece, part[:, k], len(chance))
        return used


def _lattices(data: np.ndarray, start: np.ndarray, end: np.ndarray,
              pieces: np.ndarray) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Lattices of byte ranges, of like length each, and which ranges they hold."""
    sizes = end - start
    for least, most in ((1, 6), (7, 12), (13, 24), (25, PART_BYTES)):
        chosen = np.flatnonzero((sizes >= least) & (sizes <= most))
        for own in np.array_split(chosen, len(chosen) // 20_000 + 1):
            if len(own):
                full = sizes[own] + 1
                place = np.cumsum(full) - full
                buffer = np.full(full.sum(), _START[0], np.uint8)
                step = np.arange(sizes[own].sum()) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
                buffer[np.repeat(place + 1, sizes[own]) + step] = data[np.repeat(start[own], sizes[own]) + step]
                yield own, Lattice(buffer, full, pieces)


def _parts(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut long words; returns the parts and the word each belongs to."""
    times = -(-(end - start) // PART_BYTES)
    word = np.repeat(np.arange(len(start)), times)
    begin = start[word] + PART_BYTES * (np.arange(len(word)) - np.repeat(np.cumsum(times) - times, times))
    return begin, np.minimum(begin + PART_BYTES, end[word]), word


@dataclass
class Models:
    names: list[str]
    pieces: np.ndarray
    chance: np.ndarray


def train(labelled: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang") -> Models:
    """One model per language in ``labelled``; rows without a language do not count."""
    rows = labelled.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"),
                           F.col(f"`{lang}`").alias("lang")).filter("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count()
    chosen = rows.join(F.broadcast(sizes), "lang").filter(
        F.pmod(F.xxhash64("id"), F.lit(1 << 30)) * F.col("count") < TRAINING_DOCUMENTS * (1 << 30))
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counted = (chosen.select("lang", F.explode(F.split(folded, r"[\x00-`{-\x7F]+")).alias("word"))
               .filter("word != ''").groupBy("lang", "word").count().toPandas()
               .sort_values(["lang", "word"], ignore_index=True))
    names = sorted(counted["lang"].unique())
    vocab = vocabulary(model_file)
    hashes = W.phrase_hashes(vocab)
    order = np.argsort(hashes)
    pieces, single = hashes[order], np.array([len(v) == 1 for v in vocab])[order]
    chance = np.full((len(pieces), len(names)), 1 / len(pieces))
    words = [w.encode() for w in counted["word"]]
    data = np.frombuffer(b"".join(words), np.uint8)
    end = np.cumsum([len(w) for w in words], dtype=np.int64)
    start, end, word = _parts(end - [len(w) for w in words], end) if words else (end, end, end)
    number, times = counted["lang"].map({n: k for k, n in enumerate(names)}).to_numpy(), counted["count"].to_numpy()
    for _ in range(ROUNDS if words else 0):
        used = np.zeros_like(chance)
        for own, lattice in _lattices(data, start, end, pieces):
            count = np.zeros((len(own), len(names)))
            count[np.arange(len(own)), number[word[own]]] = times[word[own]]
            used += lattice.expected(chance, count)
        # A little of what all languages use keeps unseen pieces possible.
        used += 0.01 * used.mean(axis=1, keepdims=True) + 1e-3
        chance = used / used.sum(axis=0)
        chance[single] = np.maximum(chance[single], FLOOR)
    return Models(names, pieces, chance)


def _identify(models: Models):
    def compute(column):
        for first, last, texts in W.slices(column, W.lower_ascii()):
            words = W.find_words(texts, _LETTERS)
            score = np.zeros((texts.rows, len(models.names)))
            # Each distinct word of the slice is scored once.
            _, at, number = np.unique(words.hash, return_index=True, return_inverse=True)
            begin, end, word = _parts(words.start[at], words.end[at])
            own_score = np.zeros((len(at), len(models.names)))
            for own, lattice in _lattices(texts.data, begin, end, models.pieces):
                np.add.at(own_score, word[own], lattice.whole(models.chance))
            for k in range(len(models.names)):
                score[:, k] = np.bincount(words.row, own_score[number, k], texts.rows)
            best = score.argmax(axis=1) if models.names else np.zeros(texts.rows, np.int64)
            share = 1 / np.exp(score - score.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1).clip(1e-9)
            # A row of digits and signs only, or of symbols outside ASCII, has no language.
            lettered = np.zeros(texts.rows, dtype=bool)
            ascii_word = texts.data[words.start] < 0x80 if len(words.row) else words.row
            lettered[words.row[np.flatnonzero(ascii_word)]] = True
            for row in np.setdiff1d(words.row, np.flatnonzero(lettered)):
                lettered[row] = any(c.isalpha() for c in column[first + int(row)].as_py())
            lettered &= bool(models.names)
            yield first, last, [[models.names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                                np.where(lettered, np.minimum(share, 1), 0.0)]
    return compute


def identify(docs: DataFrame, models: Models, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and a last struct column:
    the likeliest language of each text and its probability among those known.

    A null text, or one without a letter, is ``und`` with probability 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)
    return W.with_text_struct(
        docs, text, W.fresh_name(docs.columns, "language"),
        T.StructType([T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())]),
        lambda column: _identify(sent.value)(column), keep)
