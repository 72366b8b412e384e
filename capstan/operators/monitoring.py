"""Post-broadcast monitoring: per-video state, the due list and video summaries.

State lives per day folder: every rule groups by ``(capture_date, video_id)``.
All per-video results are aggregations (``max_by``/``min_by`` on an ordering
struct instead of ranking windows), so Spark combines partial results on the
map side and a video holding a large share of all rows never lands in one task
as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.functions import json as J
from capstan.functions.delivery import DELIVERY
from capstan.functions.history import with_latest
from capstan.functions.medians import exact_medians
from capstan.functions.values import epoch_seconds
from capstan.operators.live import ENGAGEMENT_STRING_COLUMNS, MALFORMED, OK, UNAVAILABLE

ENGAGEMENT, POST_BROADCAST, NONE = "engagement", "post_broadcast", "none"


def _utc(as_of: dt.datetime) -> dt.datetime:
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def recent_days(captures: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Rows of the ``as_of`` day folder and the ``days - 1`` folders before it,
    captured no later than ``as_of``.  Both filters reach the Parquet scan."""
    as_of = _utc(as_of)
    last_day = as_of.date()
    first_day = last_day - dt.timedelta(days=days - 1)
    return captures.filter(
        F.col("capture_date").between(F.lit(first_day), F.lit(last_day))
        & (F.col("captured_at") <= F.lit(as_of))
    )


def _newest(value: Column) -> Column:
    """``value`` of the newest row: largest ``r_time``, then largest ``capture_id``."""
    return F.max_by(value, F.struct("r_time", "capture_id"))


def _oldest(value: Column) -> Column:
    return F.min_by(value, F.struct("r_time", "capture_id"))


def never_live(engagement: DataFrame) -> DataFrame:
    """Per day folder and video: observations and whether none was live.

    An unknown flag (tombstones, malformed pages) counts as live.
    """
    rows = engagement.filter(F.col("video_id").isNotNull())
    return rows.groupBy("capture_date", "video_id").agg(
        F.count(F.lit(1)).alias("observations"),
        (~F.bool_or(F.coalesce(F.col("is_live_streaming"), F.lit(True)))).alias("never_live"),
    )


def _history(engagement: DataFrame, post_broadcast: DataFrame) -> DataFrame:
    e = engagement.filter(F.col("video_id").isNotNull()).select(
        F.lit(ENGAGEMENT).alias("source"), "capture_date", "video_id", "capture_id", "r_time",
        "video_link", engagement_complete().alias("complete"),
    )
    p = post_broadcast.filter(F.col("video_id").isNotNull()).select(
        F.lit(POST_BROADCAST).alias("source"), "capture_date", "video_id", "capture_id", "r_time",
        "video_link", post_broadcast_complete().alias("complete"),
    )
    return e.unionByName(p)


def observation_span(engagement: DataFrame, post_broadcast: DataFrame) -> DataFrame:
    """First and last observation, in whole epoch seconds, per source, day and video."""
    return _history(engagement, post_broadcast).groupBy("source", "capture_date", "video_id").agg(
        F.count(F.lit(1)).alias("observations"),
        epoch_seconds(F.min("r_time")).alias("first_check"),
        epoch_seconds(F.max("r_time")).alias("last_check"),
    )


def engagement_complete() -> Column:
    """An engagement row with no missing cell: ``ok``, a location, no empty text."""
    no_empty = None
    for c in ENGAGEMENT_STRING_COLUMNS:
        cell = F.coalesce(F.col(c) != "", F.lit(True))
        no_empty = cell if no_empty is None else (no_empty & cell)
    return (F.col("status") == OK) & F.col("location").isNotNull() & no_empty


def post_broadcast_complete() -> Column:
    """A post-broadcast row is usable as soon as it has a page link."""
    return F.coalesce(F.col("video_link") != "", F.lit(False))


def first_complete_link(engagement: DataFrame, post_broadcast: DataFrame) -> DataFrame:
    """Link and time of the earliest complete observation per source, day and video."""
    complete = _history(engagement, post_broadcast).filter("complete")
    return complete.groupBy("source", "capture_date", "video_id").agg(
        _oldest(F.struct("video_link", "r_time")).alias("first")
    ).select("source", "capture_date", "video_id", "first.video_link", "first.r_time")


def video_state(sightings: DataFrame, engagement: DataFrame, post_broadcast: DataFrame) -> DataFrame:
    """Last check time and page link of every sighted video, per day folder.

    ``sightings`` holds ``(capture_date, video_id)`` of live-map streams (the id
    log, or live snapshot rows), ``engagement`` and ``post_broadcast`` the page
    rows, each capture's first delivery.  Exact repeats would not change the
    fold; the delivery choice matters only where one path carries two bodies.

    Rules, per day folder and video: post-broadcast history gives the last
    check; otherwise engagement history does, when it never showed the video
    live; otherwise the last check is 0.  The link is the earliest complete
    post-broadcast link, else the earliest complete engagement link.

    The three inputs are stacked and folded in a single aggregation (one
    shuffle by day and video, with map-side partial aggregation) instead of
    being joined to each other.
    """
    key = ["capture_date", "video_id"]
    seen = sightings.select(*key).select(
        *key, F.lit("sighting").alias("source"), F.lit(None).cast("string").alias("capture_id"),
        F.lit(None).cast("timestamp").alias("r_time"), F.lit(None).cast("string").alias("video_link"),
        F.lit(None).cast("boolean").alias("complete"), F.lit(None).cast("boolean").alias("live"),
    )
    e = engagement.filter(F.col("video_id").isNotNull()).select(
        *key, F.lit(ENGAGEMENT).alias("source"), "capture_id", "r_time", "video_link",
        engagement_complete().alias("complete"),
        F.coalesce(F.col("is_live_streaming"), F.lit(True)).alias("live"),
    )
    p = post_broadcast.filter(F.col("video_id").isNotNull()).select(
        *key, F.lit(POST_BROADCAST).alias("source"), "capture_id", "r_time", "video_link",
        post_broadcast_complete().alias("complete"), F.lit(None).cast("boolean").alias("live"),
    )
    src = F.col("source")
    order = F.struct("r_time", "capture_id")
    folded = seen.unionByName(e).unionByName(p).groupBy(*key).agg(
        F.bool_or(src == "sighting").alias("sighted"),
        F.max(F.when(src == POST_BROADCAST, F.col("r_time"))).alias("pb_last"),
        F.max(F.when(src == ENGAGEMENT, F.col("r_time"))).alias("eng_last"),
        F.bool_or(F.when(src == ENGAGEMENT, F.col("live"))).alias("eng_live"),
        F.min_by("video_link", F.when((src == POST_BROADCAST) & F.col("complete"), order)).alias("pb_link"),
        F.min_by("video_link", F.when((src == ENGAGEMENT) & F.col("complete"), order)).alias("eng_link"),
    ).filter("sighted")
    from_pb = F.col("pb_last").isNotNull()
    from_eng = F.col("eng_last").isNotNull() & ~F.col("eng_live")
    return folded.select(
        *key,
        F.when(from_pb, epoch_seconds("pb_last"))
         .when(from_eng, epoch_seconds("eng_last"))
         .otherwise(F.lit(0).cast("bigint")).alias("last_check"),
        F.when(from_pb, F.lit(POST_BROADCAST)).when(from_eng, F.lit(ENGAGEMENT))
         .otherwise(F.lit(NONE)).alias("check_source"),
        F.coalesce("pb_link", "eng_link").alias("video_link"),
    )


def due_videos(state: DataFrame, as_of: dt.datetime, cooldown: int = 900,
               host: str = "https://www.social.example") -> DataFrame:
    """Videos whose last check is at least ``cooldown`` seconds before ``as_of``
    and whose link is known; relative links get ``host`` in front."""
    now = int(_utc(as_of).timestamp())
    link = F.col("video_link")
    due = state.filter((F.lit(now) - F.col("last_check") >= cooldown) & link.isNotNull())
    return due.select(
        "capture_date", "video_id", "last_check", "check_source",
        F.when(link.contains("https:"), link).otherwise(F.concat(F.lit(host), link)).alias("page_url"),
    )


# --------------------------------------------------------------------------
# Sources and media
# --------------------------------------------------------------------------

def latest_video_metadata(metadata: DataFrame) -> DataFrame:
    """Each video's newest player metadata and how many versions there are."""
    ok = metadata.filter(F.col("status") == OK)
    return ok.groupBy("video_id").agg(
        _newest(F.struct("capture_id", "r_time", "is_live_stream", "hd_src_no_ratelimit",
                         "hd_src", "sd_src")).alias("n"),
        F.count(F.lit(1)).alias("versions"),
    ).select("video_id", "n.capture_id", "n.r_time", "n.is_live_stream", "n.hd_src_no_ratelimit",
             "n.hd_src", "n.sd_src", "versions")


def best_video_source(post_broadcast: DataFrame) -> DataFrame:
    """The best downloadable source of each ``ok`` post-broadcast page.

    The first non-empty of the rate-limit-free HD source, the rate-limit-free
    SD source and the SD source; the plain HD source is never used.  The file is
    named after the second-last ``/`` segment of the page link.
    """
    ok = post_broadcast.filter(F.col("status") == OK)

    def usable(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    return ok.select(
        "capture_id", "video_id", "r_time",
        F.coalesce(usable("hd_src_no_ratelimit"), usable("sd_src_no_ratelimit"), usable("sd_src")).alias("source_url"),
        F.concat(F.split_part(F.col("video_link"), F.lit("/"), F.lit(-2)), F.lit(".mp4")).alias("file_name"),
    )


def missing_media(sources: DataFrame, media_files: DataFrame) -> DataFrame:
    """Videos with a usable source and no stored file, with their newest source.

    Sources are folded to one row per video before the anti join, so the join
    only sees one key per video.
    """
    candidates = sources.filter(F.col("source_url").isNotNull() & F.col("video_id").isNotNull())
    newest = candidates.groupBy("video_id").agg(
        _newest(F.struct("source_url", "file_name")).alias("n")
    ).select("video_id", "n.source_url", "n.file_name")
    stored = media_files.filter(F.col("owner_kind") == "video").select(F.col("owner_key").alias("video_id")).distinct()
    return newest.join(stored, "video_id", "left_anti")


def tombstoned_videos(engagement: DataFrame) -> DataFrame:
    """Videos whose newest detail page is a tombstone."""
    rows = engagement.filter(F.col("video_id").isNotNull())
    ok = F.col("status") == OK
    return rows.groupBy("video_id").agg(
        _newest(F.struct("status", "r_time")).alias("n"),
        F.max(F.when(ok, F.col("r_time"))).alias("last_ok_at"),
        F.count(F.when(ok, F.lit(1))).alias("ok_rows"),
    ).filter(F.col("n.status") == UNAVAILABLE).select(
        "video_id", F.col("n.r_time").alias("tombstoned_at"), "last_ok_at", "ok_rows"
    )


def video_audience_summary(snapshots: DataFrame) -> DataFrame:
    """How often, how long and to how many viewers each video was shown on the map."""
    ok = snapshots.filter((F.col("status") == OK) & (F.col("video_id") != ""))
    return ok.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("capture_id").alias("captures"),
        F.min("r_time").alias("first_seen"),
        F.max("r_time").alias("last_seen"),
        F.max("viewer_count").alias("peak_viewers"),
        F.array_sort(F.collect_set("level")).alias("levels"),
    )


def video_engagement_delta(engagement: DataFrame) -> DataFrame:
    """Growth of likes and comments between a video's first and last ``ok`` page."""
    ok = engagement.filter((F.col("status") == OK) & F.col("video_id").isNotNull())
    counts = F.struct("r_time", "like_count", "comment_count")
    agg = ok.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("observations"),
        _oldest(counts).alias("f"),
        _newest(counts).alias("l"),
    )
    return agg.select(
        "video_id", "observations",
        F.col("f.r_time").alias("first_at"), F.col("l.r_time").alias("last_at"),
        F.col("f.like_count").alias("likes_first"), F.col("l.like_count").alias("likes_last"),
        (F.col("l.like_count") - F.col("f.like_count")).alias("likes_gain"),
        F.col("f.comment_count").alias("comments_first"), F.col("l.comment_count").alias("comments_last"),
        (F.col("l.comment_count") - F.col("f.comment_count")).alias("comments_gain"),
    )


def owner_video_counts(engagement: DataFrame) -> DataFrame:
    """Per owner: videos, observations, live observations and current name."""
    ok = engagement.filter(F.col("status") == OK)
    return ok.groupBy("owner_id").agg(
        F.count_distinct("video_id").alias("videos"),
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("is_live_streaming"), F.lit(1))).alias("live_observations"),
        _newest(F.col("owner_name")).alias("owner_name"),
    )


__all__ = [
    "recent_days", "never_live", "observation_span", "first_complete_link", "video_state",
    "due_videos", "latest_video_metadata", "best_video_source", "missing_media",
    "tombstoned_videos", "video_audience_summary", "video_engagement_delta",
    "owner_video_counts", "MALFORMED",
]


def viewer_location_summary(viewers: DataFrame) -> DataFrame:
    """Per day folder and video: viewer-list captures by outcome and how many
    viewer locations the readable ones listed.

    Input: viewer-list rows, each capture once.  Sizes the audience map of a
    video per day and shows how often its viewer lists were unavailable.
    """
    rows = viewers.filter(F.col("video_id").isNotNull())
    ok = F.col("status") == OK
    return rows.groupBy("capture_date", "video_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.when(ok, F.lit(1))).alias("ok_captures"),
        F.count(F.when(F.col("status") == UNAVAILABLE, F.lit(1))).alias("unavailable"),
        F.count(F.when(F.col("status") == MALFORMED, F.lit(1))).alias("malformed"),
        F.coalesce(F.sum(F.when(ok, F.col("interaction_count"))), F.lit(0)).cast("bigint").alias("locations"),
        F.max(F.when(ok, F.col("interaction_count"))).alias("max_locations"),
        F.min("r_time").alias("first_at"),
        F.max("r_time").alias("last_at"),
    )


EARTH_KM = 6371


def _distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    square = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def audience_distance(viewer_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per video: how far its viewers were from where it was streamed.

    ``viewer_rows`` are viewer lists with repeated deliveries.  A body delivered
    twice counts once; different bodies of a capture all count.  A list is
    measured from the video's latest known position at its time; lists without
    one are left out.
    """
    def coordinate(place: Column, name: str) -> Column:
        found = J.get(place, f"$.{name}", "variant")
        return F.when(~F.schema_of_variant(found).isin("STRING", "BOOLEAN"), J.get(found, "$", "double"))

    places = F.filter(F.transform("lat_longs", lambda e: F.struct(
        coordinate(J.parse(e), "lat").alias("lat"), coordinate(J.parse(e), "long").alias("lon"))),
        lambda p: p["lat"].isNotNull() & p["lon"].isNotNull())
    lists = viewer_rows.filter((F.col("status") == OK) & F.col("video_id").isNotNull()).groupBy(
        "capture_id", F.col(DELIVERY)["hash"].alias("body")).agg(
        F.min(F.struct("r_time", "video_id", places.alias("places"))).alias("c")).select("c.*").filter(F.size("places") > 0)
    positions = snapshots.filter(F.col("status") == OK).withColumn(
        "position", F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon")))
    measured = with_latest(lists, positions, "video_id", "r_time", ["capture_id", "pos"], "position").filter("position is not null")
    km = measured.select("video_id", F.posexplode("places").alias("nth", "p"), "position").select(
        "video_id", "nth", _distance_km(F.col("position.lat"), F.col("position.lon"), F.col("p.lat"), F.col("p.lon")).alias("km"))
    summary = km.groupBy("video_id").agg(
        F.count(F.when(F.col("nth") == 0, 1)).alias("captures"), F.count("*").alias("locations"),
        F.avg("km").alias("avg_km"), F.max("km").alias("max_km"))
    return summary.join(exact_medians(km, "video_id", "km"), "video_id").select(
        "video_id", "captures", "locations", "avg_km", F.col("median").alias("median_km"), "max_km")


REPLAY_COUNTS = {"replay_views": "view_count", "replay_likes": "like_count", "replay_comments": "comment_count",
                 "replay_shares": "share_count"}


def video_lifecycle(snapshots: DataFrame, details: DataFrame, replays: DataFrame, media_files: DataFrame) -> DataFrame:
    """Per sighted video, all day folders together: when it was live, its replay as
    last seen, whether it was removed, and its stored files.

    ``details`` and ``replays`` are typed engagement and post-broadcast pages.  They
    may hold repeats: every body of a capture counts, and equal ones change nothing.
    Pages of one time are folded before those of a video, so a video with most of
    the pages is spread over its times.
    """
    sighted = snapshots.filter((F.col("status") == OK) & (F.col("video_id") != "")).groupBy("video_id").agg(
        F.timestamp_seconds(F.min("start_time")).alias("started_at"), F.min("r_time").alias("first_seen"),
        F.max("r_time").alias("last_seen"), F.max("viewer_count").alias("peak_viewers"))
    is_replay = F.col("status") == OK
    pages = details.select("video_id", "r_time", "status").unionByName(replays.select(
        "video_id", "r_time", "status", is_replay.alias("replay"), *[F.when(is_replay, F.col(c)).alias(c) for c in REPLAY_COUNTS.values()]),
        allowMissingColumns=True).filter((F.col("status") != MALFORMED) & F.col("video_id").isNotNull())
    times = pages.groupBy("video_id", "r_time").agg(
        F.min(F.col("status") == UNAVAILABLE).alias("gone"), F.max("replay").alias("replay"),
        *[F.max(c).alias(c) for c in REPLAY_COUNTS.values()])
    last = times.groupBy("video_id").agg(
        F.max_by("gone", "r_time").alias("removed"),
        F.max(F.when(F.col("replay"), F.struct("r_time", *REPLAY_COUNTS.values()))).alias("last"))
    files = media_files.filter("owner_kind = 'video'").groupBy(F.col("owner_key").alias("video_id")).agg(
        F.count("*").alias("files"), F.sum("length").alias("file_bytes"))
    none = F.lit(0).cast("bigint")
    return sighted.join(last, "video_id", "left").join(files, "video_id", "left").select(
        *sighted.columns, F.col("last.r_time").alias("replay_at"), *[F.col(f"last.{c}").alias(name) for name, c in REPLAY_COUNTS.items()],
        "removed", F.coalesce("files", none).alias("files"), F.coalesce("file_bytes", none).alias("file_bytes"))
