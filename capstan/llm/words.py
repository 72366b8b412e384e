"""Word positions and hashes of many texts at once.

The texts of an Arrow column lie end to end in one UTF-8 buffer.  Words, word
hashes and hashes of word windows are computed over that buffer with numpy, a
bounded slice of rows at a time, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan import session as S

# A slice ends at this many bytes or rows, whichever comes first; a longer text
# is a slice of its own.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ASCII_NON_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def byte_mask(separators: bytes) -> np.ndarray:
    """True for the bytes that belong to words."""
    mask = np.ones(256, dtype=bool)
    mask[list(separators)] = False
    return mask


def lower_ascii() -> np.ndarray:
    """Maps A-Z to a-z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.size = base, 0
        self.up = self.down = np.empty(0, dtype=_U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            def series(b: int) -> np.ndarray:
                steps = np.full(n, b, dtype=_U)
                steps[0] = 1
                return np.multiply.accumulate(steps)
            up, down = series(self.base), series(pow(self.base, -1, 1 << 64))
            if n > 4 * SLICE_BYTES:  # a very long text: not kept
                return up, down
            self.up, self.down, self.size = up, down, n
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_WORD_BASE)


def _running(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=out[1:])
    return out


@dataclass
class Texts:
    """A slice of texts: their bytes end to end, and where each row begins."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        total = _running(flags.astype(np.int64))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Words:
    """Words of a slice: byte range, row and hash of each, in order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    rows: int
    # Running byte hash of the slice, from which the hash of any part follows.
    _bytes: tuple[np.ndarray, np.ndarray] | None = None

    def parts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges, equal to those of words with the same bytes."""
        total, down = self._bytes
        return mix((total[end] - total[start]) * down[start])

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words within one row."""
        if len(self.row) < n:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=_U)
        first = np.flatnonzero(self.row[: len(self.row) - n + 1] == self.row[n - 1:])
        return first, self.runs(first, first + n)

    def runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` up to ``last``, exclusive."""
        if not len(self.hash):
            return np.empty(0, dtype=_U)
        if not hasattr(self, "_total"):
            up, self._down = _WORD_POWERS.get(len(self.hash))
            self._total = _running(self.hash * up)
        return mix((self._total[last] - self._total[first]) * self._down[first] + (last - first).astype(_U))


def find_words(texts: Texts, is_word: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """The longest runs of word bytes in each row, cut before each byte that ``breaks`` flags."""
    data, offsets = texts.data, texts.offsets
    inside = is_word[data]
    before = np.zeros(len(data), dtype=bool)
    after = np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    if breaks is not None:
        before &= ~breaks
        after[:-1] &= ~breaks[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    if not len(start):
        return Words(start, end, row, np.empty(0, dtype=_U), texts.rows)
    up, down = _BYTE_POWERS.get(len(data))
    total = _running(_BYTE_CODES[data] * up)
    return Words(start, end, row, mix((total[end] - total[start]) * down[start]), texts.rows, (total, down))


def phrase_hashes(phrases: list[bytes]) -> np.ndarray:
    """The hashes words with these bytes have in any text."""
    data = np.frombuffer(b"".join(phrases), dtype=np.uint8)
    sizes = np.array([len(p) for p in phrases], dtype=np.int64)
    if not len(data):
        return np.zeros(len(phrases), dtype=_U)
    end = np.cumsum(sizes)
    up, down = _BYTE_POWERS.get(len(data))
    total = _running(_BYTE_CODES[data] * up)
    start = end - sizes
    return mix((total[end] - total[start]) * down[np.minimum(start, len(data) - 1)])


def slices(column: pa.Array, fold: np.ndarray | None = None) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into slices; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(column))
        own = data[offsets[first]: offsets[last]]
        yield first, last, Texts(own if fold is None else fold[own], offsets[first: last + 1] - offsets[first])
        first = last


def with_text_struct(docs: DataFrame, text: str, name: str, added: T.StructType,
                     compute: Callable[..., Iterator[tuple[int, int, list]]],
                     keep: list[str] | None = None, also: str | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and a last struct
    column ``name`` holding what ``compute`` works out from each text.

    ``compute`` takes the texts of one Arrow batch and yields, slice by slice,
    the first row, the last row (exclusive) and one array per field of
    ``added``.  The text itself leaves Python again only if it is kept.  With
    ``also``, a kept column, ``compute`` gets that column as well.  Batches are
    bounded in bytes, so long texts take no more memory than short ones.
    """
    S.bound_batches(docs.sparkSession)
    keep = docs.columns if keep is None else keep
    source = docs.select(*[F.col(f"`{c}`") for c in keep])
    if text not in keep:
        source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`"))
    place, n_kept = source.columns.index(text), len(keep)
    schema = T.StructType([*source.schema.fields[:n_kept], T.StructField(name, added)])

    def others(batch):
        return [batch.column(keep.index(also))] if also else []

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        inner = list(arrow.field(n_kept).type)
        for batch in batches:
            for first, last, columns in compute(batch.column(place), *others(batch)):
                made = pa.StructArray.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                     for c, f in zip(columns, inner)], fields=inner)
                own = batch.slice(first, last - first).columns[:n_kept]
                yield pa.RecordBatch.from_arrays([*[c.cast(f.type) for c, f in zip(own, arrow)], made], schema=arrow)

    return source.mapInArrow(run, schema)


def fresh_name(columns: list[str], name: str) -> str:
    """``name``, with as many underscores before it as no column has yet."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
