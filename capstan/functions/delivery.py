"""Which delivery of a capture counts.

A capture can reach its table more than once: the same path delivered again
later, and occasionally the same path stamped onto a different body.  Each
capture counts once, and the first delivery wins: the earliest
``ingested_at`` (the capture time for tables without one), then the smallest
body hash.  Identical rows are interchangeable, and a per-row id settles any
remaining tie.

Projections carry the ``_delivery`` order from the raw row.  The choice is
made afterwards on the small projected rows, with a window per capture, so
raw bodies are never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELIVERY = "_delivery"
# Buckets of the ledger; all captures of one archive folder share one.
LEDGER_BUCKETS = 512


def delivery_order(df: DataFrame, *content: str) -> Column:
    """Ordering of the deliveries of one capture: smaller is earlier.

    A tie is broken by the hash of the ``content`` columns, the body by default.
    A job that reads no body names the columns it uses, so that the scan can
    leave bodies out.
    """
    first = F.col("ingested_at") if "ingested_at" in df.columns else F.col("captured_at")
    # Streams fold their state without ranking deliveries, and row ids are not
    # available there.
    row = F.lit(0).cast("bigint") if df.isStreaming else F.monotonically_increasing_id()
    return F.struct(first.alias("at"), F.xxhash64(*(content or ["body"])).alias("hash"), row.alias("row")).alias(DELIVERY)


def first_delivery(rows: DataFrame, key: str | list[str] = "capture_id") -> DataFrame:
    """One row per capture (projections with one row per capture).

    A window over each capture keeps the row with the smallest delivery order;
    the row id in that order makes it exactly one row.  Repeats are rare, so
    a map-side partial aggregation would shrink little; the window sorts only
    on the reduce side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in rows.columns if c != DELIVERY]
    first = F.min(DELIVERY).over(Window.partitionBy(*keys))
    return rows.withColumn("_first", first).filter(F.col(DELIVERY) == F.col("_first")).select(*cols)


def first_delivery_rows(rows: DataFrame, key: str = "capture_id") -> DataFrame:
    """All rows of the first delivery of each capture (projections with many
    rows per capture).  One shuffle by capture; groups hold one capture's
    rows, so they stay small."""
    cols = [c for c in rows.columns if c != DELIVERY]
    first = F.min(DELIVERY).over(Window.partitionBy(key))
    return rows.withColumn("_first", first).filter(F.col(DELIVERY) == F.col("_first")).select(*cols)


def only_first_delivery(rows: DataFrame, key: str = "capture_id") -> DataFrame:
    """One row per capture, for wide rows such as whole bodies.

    Captures that came more than once are found from the key column alone.  Only
    their rows are shuffled to choose the first; all others stay where they are
    for as long as the list of repeated keys is small enough to broadcast.
    """
    repeated = rows.groupBy(key).count().filter("count > 1").select(key)
    once = rows.join(repeated, key, "left_anti").select(*[c for c in rows.columns if c != DELIVERY])
    return once.unionByName(first_delivery(rows.join(repeated, key, "left_semi"), key))


def row_hash(captures: DataFrame) -> Column:
    """Hash of everything in a row but when it arrived."""
    content = [c for c in captures.columns if c != "ingested_at"]
    return F.xxhash64(*content, *[F.col(c).isNull() for c in content])


def without_redeliveries(captures: DataFrame, typed: Callable[..., DataFrame] | None = None) -> DataFrame:
    """``captures`` where rows that differ at most in their arrival count once.

    Unlike ``first_delivery``, another body of the same capture stays a row of its own.
    A projection ``typed``, with one row per capture row, gives its rows instead of the
    captures.  Repeats are then dropped among these small rows, after a single read.
    """
    rows = captures.withColumn("_row", F.struct("capture_id", row_hash(captures)))
    if typed:
        return first_delivery(typed(rows, ("_row",)), "_row").drop("_row")
    return only_first_delivery(rows.withColumn(DELIVERY, delivery_order(captures)), "_row").drop("_row")


def folder_bucket() -> Column:
    """The ledger bucket of a capture, by the first two folders of its path."""
    return F.pmod(F.xxhash64(F.substring_index("capture_id", "/", 2)), F.lit(LEDGER_BUCKETS)).cast("int").alias("bucket")
