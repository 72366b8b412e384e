"""The measured history of live videos as a data set that can be shared."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.functions.delivery import without_redeliveries
from capstan.operators import live as L

COUNTS = ["viewer_count", "interaction_count", "comment_count", "like_count", "share_count", "view_count"]


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under the SHA-256 digest of ``secret``, in hex."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def observations(captures: DataFrame) -> DataFrame:
    """One row per observation of a live video: its kind, time and the counts that kind has.

    A live map's streams count once per capture; of other captures every row counts,
    but for repeated deliveries.
    """
    sources = {L.LIVE_MAP: L.live_snapshots(captures)} | {
        kind: without_redeliveries(captures.filter(F.col("kind") == kind), typed) for kind, typed in (
            (L.VIEWERS, L.viewer_interaction_rows), (L.VIDEO_DETAIL, L.engagement_rows), (L.VIDEO_PAGE, L.post_broadcast_rows))}
    seen = None
    for kind, rows in sources.items():
        own = rows.filter((F.col("status") == L.OK) & (F.col("video_id") != "")).select(
            "video_id", F.lit(kind).alias("kind"), "r_time",
            *[F.col(c) if c in rows.columns else F.lit(None).cast("double" if c == "viewer_count" else "bigint").alias(c)
              for c in COUNTS])
        seen = own if seen is None else seen.unionByName(own)
    return seen


def measured_history(captures: DataFrame, secret: str, seen: DataFrame | None = None) -> DataFrame:
    """The observations of all live videos, with the seconds since the video was first
    observed in place of the time.

    ``video_key`` stands for the video.  It cannot be had from the id without the
    ``secret``, and nothing else of a capture is left.  The ``observations`` are used
    twice; a caller that keeps them meanwhile hands them over as ``seen``.
    """
    seen = observations(captures) if seen is None else seen
    first = seen.groupBy("video_id").agg(F.min("r_time").alias("first"))
    seconds = F.expr("(unix_micros(r_time) - unix_micros(first)) div 1000000")
    return seen.join(first, "video_id").select(
        keyed_hash(F.col("video_id"), secret).alias("video_key"), "kind", seconds.alias("seconds"), *COUNTS)
