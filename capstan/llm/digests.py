"""Reading sorted rows group by group, as a stream, and digests of such groups."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_runs(keys: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
    """First row, last row (exclusive) and value of each run of equal keys; nulls are equal."""
    runs, first = pc.run_end_encode(keys), 0
    for k, last in enumerate(runs.run_ends.to_pylist()):
        yield first, last, runs.values.slice(k, 1)
        first = last


def digest_runs(rows: DataFrame, key: str, text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256`` (hex) of the texts of each run of rows with the same key,
    joined by ``separator``.

    The rows of a key must lie next to each other, in order, within one partition.
    They are read as a stream, so a key may have any number of them.
    """
    slim = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    between, kind = separator.encode(), slim.schema["key"].dataType.simpleString()

    def run(batches):
        own = digest = None
        for batch in batches:
            keys, digests = [], []
            for first, last, value in key_runs(batch.column(0)):
                joined = separator.join(batch.column(1).slice(first, last - first).to_pylist()).encode()
                if own is not None and value.equals(own):
                    digest.update(between + joined)
                    continue
                if own is not None:
                    keys.append(own)
                    digests.append(digest.hexdigest())
                own, digest = value, sha256(joined)
            if keys:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(keys), pa.array(digests)], names=[key, "sha256"])
        if own is not None:
            yield pa.RecordBatch.from_arrays([own, pa.array([digest.hexdigest()])], names=[key, "sha256"])

    return slim.mapInArrow(run, f"`{key}` {kind}, sha256 string")
