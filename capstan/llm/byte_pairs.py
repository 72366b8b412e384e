"""Byte-level BPE ids of every text, and the bytes back from the ids.

Encoded texts form a monoid: two encoded neighbours can be joined into the
encoding of both together, so a text is encoded as a tree.

* A text is halved where no match of the split pattern can cross, down to a
  bounded size.  There, joining is concatenation.
* A match that is not a token itself is halved too, down to a few bytes.  Two
  halves are joined by encoding a window over their border anew.  The window
  grows until it begins and ends with the tokens that were there before.

The second rule is exact.  Tokens are the encoding of their bytes whenever each
two neighbours are the encoding of theirs, because the first merge across a
border would also happen between those two alone.  Once a window keeps its outer
tokens, every pair of neighbours has that property.

Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

from base64 import b64decode
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from capstan.llm import words as W

# The split pattern that the public 50k vocabularies were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of it goes on from a letter to another kind of character, or into white space.
WALL = r"\p{L}(?=\P{L})|\S(?=\s)"

LEAF_CHARS, LEAF_BYTES = 1 << 16, 24
# Matches remembered per Python worker.  A full table starts anew, which costs time only.
TABLE_MATCHES = 500_000
IDS = np.dtype("<u4")


class Encoder(dict):
    """Packed ids of each distinct match of the split pattern, worked out when first asked for."""

    def __init__(self, rank_file: str, split: str = SPLIT, wall: str = WALL):
        super().__init__()
        with open(rank_file, "rb") as lines:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split, self.wall = regex.compile(split), regex.compile(wall)

    def __missing__(self, match: str) -> bytes:
        self[match] = packed = np.array(self.encode_bytes(match.encode()), IDS).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed as little-endian unsigned 32-bit integers."""
        if len(text) > LEAF_CHARS:
            wall = self.wall.search(text, len(text) // 2)
            if wall:
                return self.encode(text[:wall.end()]) + self.encode(text[wall.end():])
        if len(self) > TABLE_MATCHES:
            self.clear()
        return b"".join(map(self.__getitem__, self.split.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, IDS).tolist()))

    def encode_bytes(self, piece: bytes) -> list[int]:
        """The ids of one match."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        # Halves of a power of two keep runs of one character aligned.
        half = 1 << (len(piece) - 1).bit_length() - 1
        return self.join(self.encode_bytes(piece[:half]), self.encode_bytes(piece[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two neighbours' bytes together."""
        reach = 2
        while True:
            before, after = left[-reach:], right[:reach]
            window = self.merge(b"".join(map(self.tokens.__getitem__, before + after)))
            if ((len(before) == len(left) or window[0] == before[0])
                    and (len(after) == len(right) or window[-1] == after[-1])):
                return left[:-reach] + window + right[reach:]
            reach *= 2

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbouring parts, lowest rank first and leftmost among equals."""
        size, ranks = len(piece), self.ranks
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # by where a part begins; a merged one ends at 0
        pairs = [(ranks[piece[k:k + 2]], k, k + 2) for k in range(size - 1) if piece[k:k + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, first, stop = heappop(pairs)
            second = end[first]
            if not second or second == size or end[second] != stop:
                continue  # one of the two has been merged since
            end[first], end[second] = stop, 0
            if stop < size:
                before[stop] = first
                self._offer(pairs, piece, first, end[stop])
            if first:
                self._offer(pairs, piece, before[first], stop)
        return [ranks[piece[k:stop]] for k, stop in enumerate(end) if stop]

    def _offer(self, pairs: list, piece: bytes, first: int, stop: int) -> None:
        rank = self.ranks.get(piece[first:stop])
        if rank is not None:
            heappush(pairs, (rank, first, stop))


@lru_cache(maxsize=1)
def _encoder(rank_file: str) -> Encoder:
    return Encoder(rank_file)


def encode_and_decode(docs: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None,
                      decode: bool = True) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and a last struct column:
    the ids of each text, packed as little-endian unsigned 32-bit integers (the
    layout that training loaders map into memory), and the bytes they decode to.

    No special tokens are added or recognised.  A null or empty text has no ids.
    The tasks read ``rank_file`` (one base64 token and its rank per line), so it
    must lie at that path on every machine.
    """
    name = W.fresh_name(docs.columns, "tokens")
    fields = [T.StructField("ids", T.BinaryType())] + [T.StructField("decoded", T.BinaryType())] * decode

    def compute(column):
        encoder = _encoder(rank_file)
        for first, last, _ in W.slices(column):
            ids = [encoder.encode(t) for t in column.slice(first, last - first).fill_null("").to_pylist()]
            yield first, last, [ids, list(map(encoder.decode, ids))] if decode else [ids]

    return W.with_text_struct(docs, text, name, T.StructType(fields), compute, keep)
