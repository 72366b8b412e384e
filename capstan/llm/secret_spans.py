"""Secrets left in texts: known patterns, and what a tagger finds beyond them.

Three patterns catch assignments to names such as ``password``, access keys and
long hexadecimal strings.  A conditional random field learns from their finds
what secrets look like (shape, neighbouring words, kind of file) and tags the
tokens of every text; what it finds outside the patterns' spans is added.
"""

from __future__ import annotations

import random
import re
import string
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.llm import words as W
from capstan.llm.crf import BEGIN, OUTSIDE, Crf

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ["assign", "access", "hex", "tagged"]
LEAST = {"assign": 8, "access": 16, "hex": 32}

# Secrets that the training texts are given besides their own.
ALPHABETS = [string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
             string.digits + string.ascii_letters, string.digits + string.ascii_letters + "+/"]

# Documents whose tokens train the tagger at most, and tokens per example.
TRAINING_DOCUMENTS = 4000
AROUND = 5

# Tokens are runs of ASCII letters, digits, "+", "/", "_" and "-", and runs of
# characters outside ASCII.
_TOKEN = W.byte_mask(bytes(b for b in range(0x80) if not (chr(b).isalnum() or chr(b) in "+/_-")))
_BUCKETS, _TEMPLATES = 256, 14
# Tokens whose features are held at once.
_BLOCK = 1 << 18
_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def pattern_spans(text: str, long_token: bool = True) -> list[tuple[str, int, int]]:
    """Spans of the three patterns; ``long_token`` is False when no token of the
    text is long enough for a hexadecimal string."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in ("passw", "secret", "token", "api")):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    if long_token:
        spans += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= LEAST["hex"]]
    return spans


class _Tokens:
    """Tokens of a slice with what their features need."""

    def __init__(self, texts: W.Texts):
        self.texts = texts
        data = texts.data
        wide = data >= 0x80
        self.words = words = W.find_words(texts, _TOKEN, np.diff(wide, prepend=wide[:1]))
        self.size = words.end - words.start
        code = np.arange(256)
        self.kinds = {}
        for name, wanted in {"digit": (code >= 48) & (code < 58), "upper": (code >= 65) & (code < 91),
                             "lower": (code >= 97) & (code < 123), "wide": code >= 128,
                             "hex": ((code >= 48) & (code < 58)) | ((code >= 97) & (code < 103))}.items():
            total = np.concatenate([[0], np.cumsum(wanted[data], dtype=np.int32)])
            self.kinds[name] = total[words.end] - total[words.start]
        # How much of each file is code-like punctuation.
        self.code_share = texts.per_row(np.isin(data, list(b"={};:\"'"))) / np.maximum(1, np.diff(texts.offsets))

    def features(self, at: np.ndarray) -> np.ndarray:
        """The active features of the tokens ``at``: one per template."""
        words, data, k = self.words, self.texts.data, self.kinds
        size = self.size[at]
        byte = lambda place: np.where((place >= 0) & (place < len(data)), data[np.clip(place, 0, len(data) - 1)], 0)

        def neighbour(step: int) -> np.ndarray:
            place = np.clip(at + step, 0, len(words.row) - 1)
            same = (words.row[place] == words.row[at]) & (place == at + step)
            return np.where(same, (words.hash[place] % np.uint64(_BUCKETS - 1)).astype(np.int64) + 1, 0)

        share = lambda name: np.minimum(8 * k[name][at] // size, 7)
        gap = byte(words.start[at] - 1)
        values = [
            np.zeros(len(at), np.int64), np.searchsorted([6, 8, 12, 16, 20, 24, 32, 40, 64], size, side="right"),
            share("digit"), share("upper"), share("lower"), share("hex"), share("wide"),
            8 * (k["digit"][at] > 0) + 4 * (k["upper"][at] > 0) + 2 * (k["lower"][at] > 0) + (k["wide"][at] > 0),
            gap, np.where(gap == 32, byte(words.start[at] - 2), gap), byte(words.end[at]),
            neighbour(-1), neighbour(1),
            np.searchsorted([0.005, 0.01, 0.02, 0.05, 0.1], self.code_share[words.row[at]]),
        ]
        return np.stack([v.astype(np.int32) + _BUCKETS * t for t, v in enumerate(values)], axis=1)


def _secrets(text: str) -> list[tuple[int, int, int, int]]:
    """Where the secrets of the patterns' finds lie, in order, each after the span of its name (if any)."""
    found = [(*m.span(1), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    found += [(start, start, start, end) for kind, start, end in pattern_spans(text) if kind != "assign"]
    kept, last = [], 0
    for span in sorted(found):
        if span[0] >= last:
            kept.append(span)
            last = span[3]
    return kept


def _altered(text: str, secrets: list[tuple[int, int, int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """``text`` with secrets of other alphabets and lengths, after other names, and where they lie.

    So the tagger learns from what surrounds a secret, not from the patterns' own shape."""
    rng = random.Random(crc32(text.encode()))
    names = re.findall(r"[A-Za-z_]{3,16}", text[:secrets[0][0]]) or ["key"]
    parts, spans, size, at = [], [], 0, 0
    for name, name_end, start, end in secrets:
        other = rng.choice(names) if name_end > name else ""
        value = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(12, 64)))
        before = text[at:name] + other + text[name_end:start]
        parts += [before, value]
        spans.append((size + len(before), size + len(before) + len(value)))
        size, at = spans[-1][1], end
    return "".join([*parts, text[at:]]), spans


def _chains(bodies: list[str], secrets: list[list[tuple[int, int]]]) -> list[list[list[int]]]:
    """Short token chains around each text's secrets, and one elsewhere."""
    made = []
    for first, last, texts in W.slices(pa.array(bodies, pa.string())):
        tokens = _Tokens(texts)
        words = tokens.words
        point = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        begin = np.searchsorted(words.row, np.arange(texts.rows + 1))
        for row, spans in enumerate(secrets[first:last]):
            a, b = begin[row], begin[row + 1]
            chains = []
            if b - a > 2 * AROUND:
                base = point[texts.offsets[row]]
                left, right = point[words.start[a:b]] - base, point[words.end[a:b]] - base
                tags, centres = np.zeros(b - a, np.int64), [(b - a) // 2]
                for start, end in spans:
                    value = np.flatnonzero((left >= start) & (right <= end))
                    if len(value):
                        tags[value] = 2
                        tags[value[0]] = BEGIN
                        centres.append(value[0])
                for c in centres:
                    c = min(max(c, AROUND), b - a - AROUND - 1)
                    chosen = np.arange(c - AROUND, c + AROUND + 1)
                    chains.append([*tokens.features(a + chosen).ravel().tolist(), *tags[chosen].tolist()])
            made.append(chains)
    return made


def _examples(column):
    """Chains of each text, and of a copy with altered secrets if it has any."""
    for first, last, _ in W.slices(column):
        bodies = column.slice(first, last - first).fill_null("").to_pylist()
        secrets = [_secrets(text) for text in bodies]
        made = _chains(bodies, [[span[2:] for span in own] for own in secrets])
        holding = [k for k, own in enumerate(secrets) if own]
        altered = [_altered(bodies[k], secrets[k]) for k in holding]
        for k, more in zip(holding, _chains([t for t, _ in altered], [s for _, s in altered])):
            made[k] += more
        yield first, last, [made]


def train(docs: DataFrame, text: str = "text") -> Crf:
    """A tagger learned from at most ``TRAINING_DOCUMENTS`` documents, half of
    them with a secret that the patterns find, chosen by the hash of their text."""
    body = docs.select(F.col(f"`{text}`").alias("text")).filter(F.col("text").isNotNull())
    marked = F.col("text").rlike(r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{12}")
    order = F.xxhash64("text")
    half = TRAINING_DOCUMENTS // 2
    total = max(1, body.count())
    # Plain documents are plentiful: a hash range holding about twice the wanted
    # number spares sorting them all.
    near = F.pmod(order, F.lit(1 << 20)) <= int((1 << 20) * min(1.0, 2 * half / total))
    chosen = (body.filter(marked).orderBy(order).limit(half)
              .unionAll(body.filter(~marked & near).orderBy(order).limit(half)))
    chains = W.with_text_struct(chosen, "text", "made", T.StructType([
        T.StructField("chains", T.ArrayType(T.ArrayType(T.IntegerType())))]), _examples, []).select(
        F.explode("made.chains").alias("chain"))
    rows = np.array([r.chain for r in chains.collect()], dtype=np.int64).reshape(
        -1, (2 * AROUND + 1) * (_TEMPLATES + 1))
    crf = Crf(_BUCKETS * _TEMPLATES)
    if len(rows):
        rows = rows[np.lexsort(rows.T)]
        split = (2 * AROUND + 1) * _TEMPLATES
        crf.fit(rows[:, :split].reshape(len(rows), -1, _TEMPLATES), rows[:, split:])
    return crf


def _find(crf: Crf):
    def compute(column):
        for first, last, texts in W.slices(column):
            tokens = _Tokens(texts)
            words = tokens.words
            at = np.arange(len(words.row))
            scores = [crf.scores(tokens.features(at[k:k + _BLOCK])) for k in range(0, len(at), _BLOCK)]
            tags = crf.decode(np.concatenate(scores), words.row) if len(at) else at
            long_rows = set(words.row[tokens.size >= LEAST["hex"]].tolist())
            tagged: dict[int, list] = {}
            point = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)]) if (tags != OUTSIDE).any() else None
            for k, tag in zip(at[tags != OUTSIDE], tags[tags != OUTSIDE]):
                row = int(words.row[k])
                base = point[texts.offsets[row]]
                start, end = int(point[words.start[k]] - base), int(point[words.end[k]] - base)
                if tag == BEGIN or k == 0 or words.row[k - 1] != row or tags[k - 1] == OUTSIDE:
                    tagged.setdefault(row, []).append(["tagged", start, end])
                else:
                    tagged[row][-1][2] = end
            spans = []
            for row, text in enumerate(column.slice(first, last - first).fill_null("").to_pylist()):
                found = pattern_spans(text, row in long_rows)
                found += [t for t in tagged.get(row, []) if not any(s < t[2] and t[1] < e for _, s, e in found)]
                found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            yield first, last, [spans]
    return compute


def find_secrets(docs: DataFrame, crf: Crf, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and a last struct column
    with the spans found: kind, start and end (exclusive) in code points.

    A null text has no spans.  Spans of kind ``tagged`` come from the tagger
    and overlap no other.
    """
    sent = docs.sparkSession.sparkContext.broadcast(crf)
    return W.with_text_struct(docs, text, W.fresh_name(docs.columns, "secrets"),
                              T.StructType([T.StructField("spans", _SPANS)]),
                              lambda column: _find(sent.value)(column), keep)


def mask_secrets(docs: DataFrame, crf: Crf, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``."""
    found = find_secrets(docs, crf, text)
    name, body = found.columns[-1], F.col(f"`{text}`")
    spans = F.col(f"{name}.spans")
    # Overlapping spans count as one: the text goes on after the furthest end.
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    merged = F.aggregate(spans, start, lambda done, s: F.when(s["end"] <= done["end"], done).otherwise(F.struct(
        F.concat(done["text"], F.when(s["start"] < done["end"], F.lit("")).otherwise(F.concat(
            F.substring(body, (done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int")),
            F.lit(mask)))).alias("text"), s["end"].alias("end"))),
        lambda done: F.concat(done["text"], F.substring(body, (done["end"] + 1).cast("int"), F.char_length(body))))
    return found.select(*[F.when(F.size(spans) > 0, merged).otherwise(body).alias(c) if c == text
                          else F.col(f"`{c}`") for c in docs.columns])
