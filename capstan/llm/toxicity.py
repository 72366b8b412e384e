"""Toxic texts, by a weighted grammar over clauses.

Words become symbols: insults and threats (learned from labelled documents, as
words or word beginnings), and small fixed lists of targets, negations and
reporting verbs.  Four transducers, composed into one, rewrite the symbols of a
clause: a denied or reported insult weighs little, one aimed at somebody weighs
more than one that stands alone, and a threat weighs most before whom it is meant
for.  A document's score adds up its matched clauses.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan import session as S
from capstan.llm import words as W

# Labelled documents the words are learned from, on average, chosen by the hash
# of their text.
TRAINING_DOCUMENTS = 20_000
# A learned word stands in this share of toxic documents at least, and is this
# many times (as a natural logarithm) more frequent there.
LEAST_SHARE, LEAST_DOCUMENTS, LEAST_ODDS = 0.01, 5, 3.0
STEM = range(4, 13)
# Characters of a learned run in scripts without spaces.
RUN = range(1, 7)

WORDS = {
    "threat": "kill hurt destroy beat stab shoot tuer frapper töten schlagen matar golpear",
    "target": "you your he she they them him her tu toi vous il elle ils du dich ihr er sie tú usted ellos él ella",
    "negation": "not never no isn't aren't wasn't pas jamais nicht nie kein keine nunca",
    "report": "said says called quoted wrote dit écrit sagte nannte schrieb dijo llamó escribió",
}
THREAT_WEIGHT = 1.5

# Transducers: (state, symbol) -> (next state, written symbol).  Anything else
# is written as it is and leads back to state 0, or keeps the state of a
# transducer in KEEPS.  "word" is any other word, "end" a clause's end.
NEGATION = {(0, "negation"): (3, "word"),
            **{(k, "word"): (k - 1, "word") for k in (1, 2, 3)},
            **{(k, "negation"): (3, "word") for k in (1, 2, 3)},
            **{(k, s): (k, s) for k in (1, 2, 3) for s in ("target", "report")},
            **{(k, s): (0, f"denied {s}") for k in (1, 2, 3) for s in ("insult", "threat")}}
REPORT = {(0, "report"): (1, "word"), (1, "end"): (0, "end"),
          **{(1, s): (1, f"reported {s}") for s in ("insult", "threat")}}
TARGET = {(0, "target"): (1, "target"), (1, "end"): (0, "end"), (1, "insult"): (1, "aimed insult"),
          (1, "threat"): (1, "aimed threat")}
# A threat and its target, with a word between them at most.
VICTIM = {**{(k, s): (1, s) for k in (0, 1, 2) for s in ("threat", "aimed threat")},
          (1, "word"): (2, "word"), **{(k, "target"): (0, "threatened target") for k in (1, 2)}}
KEEPS = (REPORT, TARGET)
FACTORS = {"insult": 0.7, "aimed insult": 1.3, "threat": 0.3, "aimed threat": 1.0,
           "threatened target": 2.5}  # all other insults and threats: 0.2


def compose(first: dict, second: dict, symbols: list[str], keeps: tuple = KEEPS) -> dict:
    """One transducer that feeds what ``first`` writes to ``second``."""
    def step(machine, state, symbol):
        return machine.get((state, symbol), (state if machine in keeps else 0, symbol))

    whole, todo, seen = {}, [(0, 0)], {(0, 0): 0}
    while todo:
        a, b = todo.pop()
        for symbol in symbols:
            a2, written = step(first, a, symbol)
            b2, written = step(second, b, written)
            if (a2, b2) not in seen:
                seen[a2, b2] = len(seen)
                todo.append((a2, b2))
            whole[seen[a, b], symbol] = (seen[a2, b2], written)
    return whole


SYMBOLS = ["word", "insult", "end", *WORDS]


@dataclass
class Grammar:
    """Learned words with weights, and the score of a text in which nothing
    matches.  ``stems`` match as beginnings, ``runs`` anywhere in text of a
    script without spaces."""

    words: dict[str, float]
    stems: dict[str, float]
    base: float
    runs: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.machine = compose(compose(compose(NEGATION, REPORT, SYMBOLS), TARGET, SYMBOLS), VICTIM, SYMBOLS)
        named = {w: (kind, THREAT_WEIGHT) for kind, text in WORDS.items() for w in text.split()}
        named |= {w: ("insult", weight) for w, weight in self.words.items()}
        self.tables = [(None, False, *self._table(named))]
        for inside, parts in ((False, self.stems), (True, self.runs)):
            for size in sorted({len(s.encode()) for s in parts}):
                own = {s: ("insult", weight) for s, weight in parts.items() if len(s.encode()) == size}
                self.tables.append((size, inside, *self._table(own)))

    @staticmethod
    def _table(entries: dict):
        keys = W.phrase_hashes([w.encode() for w in entries])
        order = np.argsort(keys)
        values = list(entries.values())
        return keys[order], [values[k] for k in order]

    def symbols(self, texts: W.Texts, words: W.Words, alone: np.ndarray) -> dict[int, tuple[str, float]]:
        """The words that are more than a ``word``, by position; ``alone`` are the
        positions of characters that are words of their own."""
        found: dict[int, tuple[str, float]] = {}
        for size, inside, keys, values in self.tables:
            at = np.arange(len(words.row))
            hashes = words.hash
            if size is not None:
                at = (alone[words.start[alone] + size <= texts.offsets[words.row[alone] + 1]] if inside
                      else np.flatnonzero(words.end - words.start >= size))
                hashes = words.parts(words.start[at], words.start[at] + size) if len(at) else words.hash[:0]
            if not len(keys) or not len(at):
                continue
            place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[place] == hashes
            for k, p in zip(at[hit].tolist(), place[hit].tolist()):
                if k not in found or values[p][0] == "insult":
                    found[k] = values[p]
        return found


# Apostrophes belong to words, and so does everything outside ASCII.
_IS_WORD = W.byte_mask(bytes(b for b in range(0x80) if not (chr(b).isalnum() or b == 0x27)))
_CLAUSE_END = ~W.byte_mask(b".,;:!?\n|")


# First and last characters of scripts written without spaces: Thai and Lao,
# Tibetan, Burmese, Khmer, Chinese and Japanese with their signs and wide forms.
_UNSPACED = [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x30FF), (0x3400, 0x4DBF),
             (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFF9F), (0x20000, 0x3FFFF)]
_UNSPACED_RUN = re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in _UNSPACED) + "]+")
_WIDE_SIGN = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
_UNSPACED_LIMITS = np.array([[a, b + 1] for a, b in _UNSPACED]).ravel()
_WIDE_CLAUSE_END = [ord(c) for c in "、。，．：；！？"]


def _read(texts: W.Texts) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """The words of a slice, which of them are ``alone``, and its clause ends by byte.

    Each character of a script without spaces is a word of its own.
    """
    data, ends = texts.data, _CLAUSE_END[texts.data]
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return W.find_words(texts, _IS_WORD), lead, ends
    first, (b, c, d) = data[lead].astype(np.int64), (
        data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 0x3F for k in (1, 2, 3))
    code = np.where(first < 0xF0, (first & 0x0F) << 12 | b << 6 | c, (first & 0x07) << 18 | b << 12 | c << 6 | d)
    ends[lead[np.isin(code, _WIDE_CLAUSE_END)]] = True
    own = np.searchsorted(_UNSPACED_LIMITS, code, side="right") % 2 == 1
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[lead[own]] = True
    breaks[lead[own] + np.where(first[own] < 0xF0, 3, 4)] = True
    words = W.find_words(texts, _IS_WORD, breaks[:-1])
    return words, np.searchsorted(words.start, lead[own]), ends


def _count_words(column):
    """Per slice: in how many clean and toxic documents each candidate stands.

    Candidates are whole words (with a space after them), word beginnings, and
    character runs of scripts without spaces (with a space before them).
    """
    texts, labels = column.field("text"), column.field("toxic").to_pylist()
    for first, last, own in W.slices(texts, W.lower_ascii()):
        counts = (Counter(), Counter())
        words, alone, _ = _read(own)
        begin = np.searchsorted(words.row, np.arange(own.rows + 1))
        unspaced = set(words.row[alone].tolist())
        for row in range(own.rows):
            a, b = begin[row], begin[row + 1]
            distinct = {own.data[s:e].tobytes().decode(errors="replace")
                        for s, e in zip(words.start[a:b].tolist(), words.end[a:b].tolist())}
            found = {w[:k] for w in distinct for k in STEM if k <= len(w)}
            if row in unspaced:
                distinct = {w for w in distinct if not _UNSPACED_RUN.match(w)}
                text = own.data[own.offsets[row]: own.offsets[row + 1]].tobytes().decode(errors="replace")
                found |= {f" {run[k:k + n]}" for signed in _UNSPACED_RUN.findall(text)
                          for run in _WIDE_SIGN.split(signed) for n in RUN for k in range(len(run) - n + 1)}
            counts[labels[first + row]].update({f"{w} " for w in distinct} | found)
        yield counts


def _choose(found: dict[str, tuple[int, float]]) -> tuple[dict, dict, dict]:
    """Words, word beginnings and character runs to keep of the candidates
    ``found``, which have their number of toxic documents and their odds."""
    words, stems, runs = {}, {}, {}
    for start in sorted((w for w in found if " " not in w), key=lambda w: (len(w), w)):
        if any(start[:k] in stems for k in range(1, len(start))):
            continue
        # The longest beginning, or whole word, that nearly all these documents share.
        best = max((w for w in found if w.startswith(start) and found[w][0] >= 0.95 * found[start][0]),
                   key=lambda w: (len(w), w))
        (words if best[-1] == " " else stems)[best.strip()] = found[best][1]
    # Whole words that no beginning stands for: short ones, and those that begin like harmless words.
    # Targets, negations and reporting verbs keep their part in the grammar.
    fixed = {w for kind in ("target", "negation", "report") for w in WORDS[kind].split()}
    for word in (w[:-1] for w in found if w[-1] == " "):
        if word not in fixed and not any(word[:k] in stems for k in range(1, len(word) + 1)):
            words[word] = found[f"{word} "][1]
    inner = sorted((w[1:] for w in found if w[0] == " "), key=lambda w: (len(w), w))
    for part in inner:
        best = max((w for w in inner if part in w and found[f" {w}"][0] >= 0.95 * found[f" {part}"][0]),
                   key=lambda w: (len(w), w))
        if not any(run in best for run in runs):
            runs[best] = found[f" {best}"][1]
    return words, stems, runs


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> Grammar:
    """A grammar whose insults are what sets toxic documents apart.

    Copies of a whole text count once.  Rows without a text or a label do not
    count.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{toxic}`").cast("int").alias("toxic")).filter(
        "text is not null and toxic in (0, 1)")
    total = max(1, rows.count())
    rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= int((1 << 30) * min(1.0, TRAINING_DOCUMENTS / total)))
    rows = rows.dropDuplicates(["toxic", "text"])
    path = S.work_dir(labelled.sparkSession, "toxicity")
    rows.write.parquet(path)
    rows = labelled.sparkSession.read.parquet(path)
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)

    def count(batches):
        for batch in batches:
            for clean, bad in _count_words(pa.StructArray.from_arrays(batch.columns, names=["text", "toxic"])):
                names = list(clean.keys() | bad.keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array([bad[w] for w in names], pa.int64()),
                     pa.array([clean[w] for w in names], pa.int64())], names=["word", "bad", "clean"])

    odds = F.log((F.col("bad") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (n_clean + 1.0))
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * n_toxic)
    found = {r["word"]: (r["bad"], r["odds"]) for r in
             rows.mapInArrow(count, "word string, bad long, clean long").groupBy("word")
             .agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean"))
             .filter(F.col("bad") >= least).withColumn("odds", odds).filter(F.col("odds") >= LEAST_ODDS).collect()}
    words, stems, runs = _choose(found)
    # The base that makes the labels of the sample likeliest.
    seen = score(rows, Grammar(words, stems, 0.0, runs), keep=["toxic"]).select("toxic", "toxicity.score").collect()
    sign = np.array([2 * r["toxic"] - 1 for r in seen])
    total = np.array([math.log(r["score"] / max(1e-22, 1 - r["score"])) for r in seen])
    bases = np.arange(-1.0, -10.25, -0.25)
    loss = [np.logaddexp(0, -sign * (total + base)).sum() + 0.5 * abs(base + 3) for base in bases]
    return Grammar(words, stems, float(bases[int(np.argmin(loss))]), runs)


def _score(grammar: Grammar):
    def compute(column):
        for first, last, texts in W.slices(column, W.lower_ascii()):
            words, alone, clause_ends = _read(texts)
            symbols = grammar.symbols(texts, words, alone)
            ends = np.concatenate([[0], np.cumsum(clause_ends)])
            total, clauses = np.zeros(texts.rows), np.zeros(texts.rows, np.int64)
            # Clauses are numbered; only those with an insult or a threat are read.
            clause = ends[words.start] + words.row
            marked = sorted({int(clause[k]) for k, (kind, _) in symbols.items() if kind in ("insult", "threat")})
            left, right = np.searchsorted(clause, marked), np.searchsorted(clause, marked, side="right")
            for a, b in zip(left.tolist(), right.tolist()):
                state, weight = 0, 0.0
                for k in range(a, b):
                    symbol, own = symbols.get(k, ("word", 0.0))
                    state, written = grammar.machine[state, symbol]
                    if symbol in ("insult", "threat") or written == "threatened target":
                        weight += own * FACTORS.get(written, 0.2)
                total[words.row[a]] += weight
                clauses[words.row[a]] += weight > 0
            yield first, last, [1 / (1 + np.exp(-(grammar.base + np.minimum(total, 50)))), clauses]
    return compute


def score(docs: DataFrame, grammar: Grammar, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and a last struct column:
    a toxicity score from 0 to 1 and the number of clauses that matched.

    A null or empty text gets the score of one in which nothing matches.
    """
    sent = docs.sparkSession.sparkContext.broadcast(grammar)
    return W.with_text_struct(
        docs, text, W.fresh_name(docs.columns, "toxicity"),
        T.StructType([T.StructField("score", T.DoubleType()), T.StructField("clauses", T.LongType())]),
        lambda column: _score(sent.value)(column), keep)
