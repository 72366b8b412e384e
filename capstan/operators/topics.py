"""Topics across services: the hashtags of live videos and photo posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.operators.live import OK


def hashtags(text: str) -> Column:
    """The distinct hashtags of a text in lower case, without their sign.

    A hashtag is all letters, marks, decimal digits and underscores right after a
    ``#``, with a letter or digit among them."""
    found = F.regexp_extract_all(text, F.lit(r"#([\p{L}\p{M}\p{Nd}_]+)"), F.lit(1))
    return F.array_distinct(F.transform(F.filter(found, lambda t: t.rlike(r"[\p{L}\p{Nd}]")), F.lower))


def hashtag_reach(snapshots: DataFrame, posts: DataFrame) -> DataFrame:
    """Per hashtag: the live videos that carry it and their viewers, and the posts and their likes.

    ``posts`` has one row per post.  A video counts with its largest audience,
    whether or not that sighting had the hashtag.
    """
    sightings = snapshots.filter((F.col("status") == OK) & (F.col("video_id") != ""))
    audience = sightings.groupBy("video_id").agg(F.coalesce(F.max("viewer_count"), F.lit(0.0)).alias("viewers"))
    videos = sightings.select("video_id", F.explode(hashtags("message")).alias("tag")).distinct().join(audience, "video_id")
    liked = posts.select(F.explode(hashtags("caption")).alias("tag"), F.coalesce("likes", F.lit(0).cast("bigint")).alias("likes"))
    return videos.select("tag", "viewers").unionByName(liked, allowMissingColumns=True).groupBy("tag").agg(
        F.count("viewers").alias("videos"), F.coalesce(F.sum("viewers"), F.lit(0.0)).alias("viewers"),
        F.count("likes").alias("posts"), F.coalesce(F.sum("likes"), F.lit(0).cast("bigint")).alias("likes"))
