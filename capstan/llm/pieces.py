"""SentencePiece ids of every text, and the texts back from the ids.

The vocabulary has no piece that goes on past a white-space marker, so a text
can be cut before each run of markers and its chunks segmented one by one.
Each task keeps a table of the chunks it has met: the library segments every
distinct chunk once, and a text's ids are its chunks' ids in order.
"""

from __future__ import annotations

import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from capstan.llm import words as W

MARK = "▁"
# Chunks remembered per task.  A full table starts anew, which costs time only.
TABLE_CHUNKS = 100_000

# A run of spaces (or markers, which the model reads as spaces) and what follows.
_CHUNK = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")


def cuts_at_markers(model_file: str) -> bool:
    """Whether no piece of the vocabulary holds a marker after another character."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return not any(MARK in piece.lstrip(MARK) for piece in pieces)


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class ChunkTable:
    """Ids of distinct chunks; those not met before are segmented in bulk."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.end = _packed([self.model.eos_id()])
        self.mark = _packed([self.model.piece_to_id(MARK)])
        # With packed ids the table takes a third of the memory it would with lists.
        self.ids: dict[str, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        if len(self.ids) > TABLE_CHUNKS:
            self.ids.clear()
        new = [c for c in chunks if c not in self.ids]
        # The model puts one marker before whatever it is given, so each chunk
        # goes in without its first one; a lone marker would leave nothing.
        self.ids.update(zip(new, map(_packed, self.model.encode([c[1:] for c in new], num_threads=1))))
        self.ids[" "] = self.ids[MARK] = self.mark

    def encode(self, texts: list[str]) -> list[array]:
        split = [_CHUNK.findall(f" {t}") if t else [] for t in texts]
        self._learn(set(chain.from_iterable(split)))
        own = self.ids.__getitem__
        return [array("i", b"".join([*map(own, chunks), self.end])) for chunks in split]

    def decode(self, ids: list[array]) -> list[str]:
        return [self.model.decode(i.tolist()) for i in ids]


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None,
                      decode: bool = True) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and a last struct column:
    the ids of each text, closed by the end id, and the text they decode to.

    The ids are those the library gives for the whole text.  A null text is
    encoded as an empty one.  Markers in a text come back as spaces.  The
    tasks read ``model_file``, so it must lie at that path on every machine.
    """
    if not cuts_at_markers(model_file):
        raise ValueError(f"{model_file}: its pieces cross white space, so texts cannot be cut there")
    name = W.fresh_name(docs.columns, "pieces")
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType()))]
    if decode:
        fields.append(T.StructField("decoded", T.StringType()))
    tables: list[ChunkTable] = []

    def compute(column):
        if not tables:
            tables.append(ChunkTable(model_file))
        for first, last, _ in W.slices(column):
            ids = tables[0].encode(column.slice(first, last - first).fill_null("").to_pylist())
            sizes = np.fromiter(map(len, ids), np.int32, len(ids))
            flat = np.frombuffer(b"".join(ids), dtype=np.int32)
            made = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                             pa.array(flat))]
            yield first, last, [*made, tables[0].decode(ids)] if decode else made

    return W.with_text_struct(docs, text, name, T.StructType(fields), compute, keep)
