"""Benchmark passages inside documents.

The test items are cut into windows of 13 words, whose hashes travel to every
task.  Documents are scanned with the hashes of all their own windows, and each
hit is then verified word by word.  Words are runs of letters and digits after
lower-casing A-Z; every character outside ASCII counts as a letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan import session as S
from capstan.llm import words as W

WINDOW_WORDS = 13
# A document is contaminated when at least this share of its words is hit.
MIN_HIT_PERCENT = 5
# Most bytes of benchmark text sent to the tasks at once.  A larger benchmark is
# scanned for in several passes, each adding to what the one before it found.
PASS_BYTES = 16 << 20

_IS_WORD = W.byte_mask(W.ASCII_NON_ALPHANUMERIC)


def _ranges(first: str, last: str) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(first, T.LongType()), T.StructField(last, T.LongType())]))


_FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("hit_words", _ranges("first", "last")), T.StructField("spans", _ranges("start", "end")),
    T.StructField("items", T.ArrayType(T.StringType()))])


def _phrase(texts: W.Texts, words: W.Words, first: int, width: int) -> bytes:
    return b" ".join(texts.data[words.start[k]: words.end[k]].tobytes() for k in range(first, first + width))


class Windows:
    """The word windows of some test items: hashes by width, and the items that
    hold each phrase."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        self.items: dict[bytes, set] = {}
        keys: dict[int, list] = {}
        for first, _, own in W.slices(pa.array(texts, pa.large_string()), W.lower_ascii()):
            words = W.find_words(own, _IS_WORD)
            counts = words.counts()
            begin = np.searchsorted(words.row, np.arange(own.rows))
            for row in np.flatnonzero(counts):
                width = int(min(WINDOW_WORDS, counts[row]))
                at = np.arange(begin[row], begin[row] + counts[row] - width + 1)
                keys.setdefault(width, []).append(words.runs(at, at + width))
                for k in at:
                    self.items.setdefault(_phrase(own, words, k, width), set()).add(ids[first + row])
        self.keys = {width: np.unique(np.concatenate(found)) for width, found in keys.items()}


def _scan(windows):
    def compute(column, before=None):
        keys, items_of = windows.value.keys, windows.value.items
        for first, last, texts in W.slices(column, W.lower_ascii()):
            words = W.find_words(texts, _IS_WORD)
            begin = np.searchsorted(words.row, np.arange(texts.rows))
            hit = np.zeros(len(words.row), dtype=bool)
            items: dict[int, set] = {}
            for row, earlier in enumerate(before.slice(first, last - first).to_pylist() if before is not None else []):
                for r in earlier["hit_words"]:
                    hit[begin[row] + r["first"]: begin[row] + r["last"]] = True
                items[row] = set(earlier["items"])
            for width, wanted in keys.items():
                start, hashes = words.windows(width)
                place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                for at in start[wanted[place] == hashes]:
                    found = items_of.get(_phrase(texts, words, at, width))
                    if found is not None:
                        hit[at: at + width] = True
                        items.setdefault(words.row[at], set()).update(found)
            # Runs of hit words, as word positions and as code point ranges.
            at = np.flatnonzero(hit)
            cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(words.row[at]) > 0)) + 1
            head, tail = (at[np.concatenate([[0], cut])], at[np.concatenate([cut, [len(at)]]) - 1]) if len(at) else (at, at)
            row = words.row[head]
            point = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            base = point[texts.offsets[row]]
            bounds = pa.array(np.searchsorted(row, np.arange(texts.rows + 1)), pa.int32())

            def pairs(a, b, names):
                return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
                    [pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=names))

            yield first, last, [
                words.counts(), np.bincount(words.row[hit], minlength=texts.rows),
                pairs(head - begin[row], tail + 1 - begin[row], ["first", "last"]),
                pairs(point[words.start[head]] - base, point[words.end[tail]] - base, ["start", "end"]),
                [sorted(i for i in items.get(r, ()) if i is not None) for r in range(texts.rows)]]
    return compute


def _passes(benchmark: DataFrame, item_id: str, text: str):
    """The benchmark, a bounded number of bytes at a time."""
    ids, texts, size = [], [], 0
    for item, body in benchmark.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{text}`")).toLocalIterator():
        if ids and size + len(body or "") > PASS_BYTES:
            yield Windows(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(body)
        size += len(body or "")
    yield Windows(ids, texts)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and a last struct column:
    word count, words inside benchmark windows, their ranges, the ids of the
    items found, and whether the document is contaminated.

    An item of fewer than 13 words is one window.  Null texts have no words; an
    item without an id marks words but is not listed.
    """
    spark = docs.sparkSession
    name = W.fresh_name(docs.columns, "passages")
    keep = docs.columns if keep is None else keep
    found = None
    for number, windows in enumerate(_passes(benchmark, item_id, item_text)):
        sent = spark.sparkContext.broadcast(windows)
        if found is None:
            carried = keep if text in keep else [*keep, text]
            found = W.with_text_struct(docs, text, name, _FIELDS, _scan(sent), carried)
        else:
            path = f"{S.work_dir(spark, 'passages')}/pass-{number}"
            found.write.parquet(path)
            again = W.fresh_name(found.columns, name)
            found = W.with_text_struct(spark.read.parquet(path), text, again, _FIELDS, _scan(sent),
                                       found.columns, also=name).drop(name).withColumnRenamed(again, name)
    counts = F.col(name)
    contaminated = (counts["n_hit"] > 0) & (100 * counts["n_hit"] >= MIN_HIT_PERCENT * counts["n_words"])
    return found.select(*[F.col(f"`{c}`") for c in keep], counts.withField("contaminated", contaminated).alias(name))


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without contaminated documents, and without the benchmark
    passages in the others."""
    found = find_passages(docs, benchmark, text)
    name = found.columns[-1]
    spans, body = F.col(f"{name}.spans"), F.col(f"`{text}`")
    # What lies before each passage, and after the last one.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(body).cast("long")))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(
        body, (a + 1).cast("int"), (b - a).cast("int"))), "")
    return found.filter(~F.col(f"{name}.contaminated")).select(*[
        F.when(F.size(spans) > 0, rest).otherwise(body).alias(c) if c == text else F.col(f"`{c}`")
        for c in docs.columns])
