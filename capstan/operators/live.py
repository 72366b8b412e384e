"""Live-video captures to typed time series.

Input is a ``live_captures`` DataFrame (see ``capstan.sources.tables``).  Each
projection keeps ``capture_id``, ``capture_date``, ``r_time`` (the capture time)
and a ``status``: ``ok``, ``unavailable`` (a page or response saying the video
is gone) or ``malformed`` (a body that cannot be read).

Every ``*_rows`` function is a pure per-row projection: no shuffle, and a
capture delivered twice gives its rows twice, each carrying its delivery order
(``capstan.functions.delivery``).  The public projections keep the first
delivery of each capture after projecting, so only the small typed rows are
shuffled, never the raw bodies.  Columns of the captures named in ``keep`` stay
on the typed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.functions import json as J
from capstan.functions import pages as P
from capstan.functions.keysearch import key_search
from capstan.functions.delivery import DELIVERY, delivery_order, first_delivery, first_delivery_rows, only_first_delivery
from capstan.functions.values import flag, number, whole_number

LIVE_MAP = "live_map"
VIEWERS = "viewers"
VIDEO_META = "video_meta"
VIDEO_DETAIL = "video_detail"
VIDEO_PAGE = "video_page"

OK, UNAVAILABLE, MALFORMED = "ok", "unavailable", "malformed"


def _of_kind(captures: DataFrame, *kinds: str) -> DataFrame:
    """Captures of the given kinds, with their delivery order attached."""
    return captures.filter(F.col("kind").isin(*kinds)).withColumn(DELIVERY, delivery_order(captures))


def _when_ok(status: Column, value: Column) -> Column:
    return F.when(status == OK, value)


# --------------------------------------------------------------------------
# Live map polls
# --------------------------------------------------------------------------

LIVE_SNAPSHOT_COLUMNS = [
    "capture_id", "pos", "capture_date", "r_time", "lid", "level", "video_id", "lat", "lon",
    "name", "start_time", "viewer_count", "formatted_count", "publisher_category", "v_width",
    "v_height", "message", "u_profile", "status",
]


def parsed_live_maps(captures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Live-map captures with their JSON (after the guard) parsed to a variant ``v``."""
    return _of_kind(captures, LIVE_MAP).select(
        "capture_id", "capture_date", F.col("captured_at").alias("r_time"),
        F.col("level").alias("row_level"),
        J.parse(J.after_guard("body")).alias("v"), DELIVERY, *keep,
    )


def _snapshot_candidates(captures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stream rows plus one ``_marker`` row per parsed map without streams, so
    that such a map still takes part in choosing a capture's delivery."""
    maps = parsed_live_maps(captures, keep)
    streams = F.when(F.col("v").isNotNull(), J.get("v", "$.payload.streams", "array<variant>"))
    exploded = maps.select("*", F.posexplode_outer(streams).alias("pos", "s"))
    s = "s"
    video_id = J.get(s, "$.videoID", "string")
    status = F.when(F.col("v").isNull() | video_id.isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK))
    return exploded.select(
        "capture_id",
        F.col("pos").cast("int").alias("pos"),
        "capture_date",
        "r_time",
        J.get("v", "$.lid", "string").alias("lid"),
        J.get("v", "$.payload.level", "int").alias("level"),
        video_id.alias("video_id"),
        J.get(s, "$.lat", "double").alias("lat"),
        J.get(s, "$.long", "double").alias("lon"),
        J.get(s, "$.name", "string").alias("name"),
        J.get(s, "$.startTime", "bigint").alias("start_time"),
        number(J.get(s, "$.viewerCount", "string")).alias("viewer_count"),
        J.get(s, "$.formattedCount", "string").alias("formatted_count"),
        J.get(s, "$.publisherCategory", "string").alias("publisher_category"),
        J.get(s, "$.width", "int").alias("v_width"),
        J.get(s, "$.height", "int").alias("v_height"),
        J.get(s, "$.message", "string").alias("message"),
        J.get(s, "$.url", "string").alias("u_profile"),
        status.alias("status"),
        (F.col("pos").isNull() & F.col("v").isNotNull()).alias("_marker"),
        DELIVERY, *keep,
    )


def live_snapshot_rows(captures: DataFrame) -> DataFrame:
    """One row per element of ``payload.streams`` of each live-map capture.

    A body that does not parse gives one ``malformed`` row with NULL ``pos``; a
    map without streams gives no row; a stream without ``videoID`` is
    ``malformed``.  Repeated deliveries are all kept.
    """
    return _snapshot_candidates(captures).filter(~F.col("_marker")).drop("_marker")


def live_snapshots(captures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed stream sightings of each capture's first delivery, one row per
    ``(capture_id, pos)``."""
    return first_delivery_rows(_snapshot_candidates(captures, keep)).filter(~F.col("_marker")).drop("_marker")


def video_id_log(snapshots: DataFrame) -> DataFrame:
    """Per day folder, every video sighted on the live map.

    Input: ``live_snapshots`` rows (each capture once).  A video twice in one
    map counts twice.  Partial aggregation keeps a very popular video cheap.
    """
    ok = snapshots.filter((F.col("status") == OK) & (F.col("video_id") != ""))
    return ok.groupBy("capture_date", "video_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("r_time").alias("first_seen"),
        F.max("r_time").alias("last_seen"),
    )


def live_followups(snapshots: DataFrame, min_viewers: int = 10, keep: tuple[str, ...] = ()) -> DataFrame:
    """Follow-up requests for every ``ok`` stream sighting, with the columns
    ``keep`` of the sighting.

    A ``video_meta`` and a ``video_detail`` request always; a ``viewers``
    request, carrying the count as a whole number, when the count exceeds
    ``min_viewers``.
    """
    ok = snapshots.filter(F.col("status") == OK)
    count = F.col("viewer_count")
    requests = F.array_compact(F.array(
        F.struct(F.lit(VIDEO_META).alias("kind"), F.lit(None).cast("bigint").alias("viewer_count")),
        F.struct(F.lit(VIDEO_DETAIL).alias("kind"), F.lit(None).cast("bigint").alias("viewer_count")),
        F.when(count > min_viewers,
               F.struct(F.lit(VIEWERS).alias("kind"), count.try_cast("bigint").alias("viewer_count"))),
    ))
    return ok.select("capture_id", "pos", "video_id", *keep, F.explode(requests).alias("r")).select(
        "capture_id", "pos", "r.kind", "video_id", "r.viewer_count", *keep
    )


def followup_coverage(snapshots: DataFrame, captures: DataFrame, timeout: int = 2500) -> DataFrame:
    """Per day and kind: follow-up requests, how many were answered by a capture
    within ``timeout`` seconds, and how long that took.

    Requests and captures meet per video in time slots of that length, each
    capture in its own slot and the one before.  So one window finds every
    answer, and the most watched video is spread over as many groups as slots.
    """
    slot = timeout * 1_000_000
    asked = live_followups(snapshots, keep=("r_time", "capture_date")).filter(F.col("video_id") != "").select(
        "kind", "video_id", "capture_date", F.unix_micros("r_time").alias("at"), F.lit(None).cast("bigint").alias("answer")
    ).withColumn("slot", F.floor(F.col("at") / slot))
    at = F.unix_micros("captured_at")
    given = captures.filter(F.col("kind").isin(VIDEO_META, VIDEO_DETAIL, VIEWERS)).select(
        "kind", "video_id", at.alias("at")).filter(F.col("video_id") != "").distinct().select(
        "kind", "video_id", F.lit(None).cast("date").alias("capture_date"), "at", F.col("at").alias("answer"),
        F.explode(F.array(F.floor(F.col("at") / slot), F.floor(F.col("at") / slot) - 1)).alias("slot"))
    later = Window.partitionBy("kind", "video_id", "slot").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    waits = asked.unionByName(given).withColumn("first", F.min("answer").over(later)).filter("answer is null").select(
        "capture_date", "kind", F.when(F.col("first") - F.col("at") <= slot, (F.col("first") - F.col("at")) / 1e6).alias("wait"))
    return waits.groupBy("capture_date", "kind").agg(
        F.count("*").alias("requests"), F.count("wait").alias("answered"), F.avg("wait").alias("avg_wait"),
        F.max("wait").alias("max_wait"))


def live_place_hours(snapshots: DataFrame) -> DataFrame:
    """Live videos and their audience per UTC hour and one-degree cell.

    A video counts once per hour and cell, with its largest viewer count there.
    ``top_video`` is NULL where no video has a count.
    """
    hour = 3_600_000_000
    placed = snapshots.filter((F.col("status") == OK) & (F.col("video_id") != "") & F.col("lat").between(-90, 90)
                              & F.col("lon").between(-180, 180))
    videos = placed.groupBy(
        F.timestamp_micros((F.floor(F.unix_micros("r_time") / hour) * hour).cast("bigint")).alias("hour"),
        F.floor("lat").cast("int").alias("lat_cell"),
        F.when(F.col("lon") == 180, -180).otherwise(F.floor("lon")).cast("int").alias("lon_cell"),
        "video_id").agg(F.max("viewer_count").alias("most"))
    rank = F.when(F.col("most").isNotNull(), F.struct(-F.col("most"), "video_id"))
    return videos.groupBy("hour", "lat_cell", "lon_cell").agg(
        F.count("*").alias("videos"), F.sum(F.coalesce("most", F.lit(0.0))).alias("viewers"),
        F.min_by("video_id", rank).alias("top_video"))


# --------------------------------------------------------------------------
# Viewer lists and player metadata
# --------------------------------------------------------------------------

def viewer_interaction_rows(captures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Viewer-location lists, one row per viewers capture (repeats kept)."""
    rows = _of_kind(captures, VIEWERS).select(
        "capture_id", "video_id", "capture_date", F.col("captured_at").alias("r_time"),
        F.col("body").startswith("for").alias("guarded"),
        J.parse(J.after_guard("body")).alias("v"), DELIVERY, *keep,
    )
    ok = F.col("guarded") & F.col("v").isNotNull()
    lat_longs = F.coalesce(
        F.transform(J.get("v", "$.payload.lat_longs", "array<variant>"), lambda e: J.json_text(e)),
        F.array().cast("array<string>"),
    )
    status = (F.when(~F.col("guarded"), F.lit(UNAVAILABLE))
              .when(F.col("v").isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK)))
    return rows.select(
        "capture_id", "video_id", "capture_date", "r_time",
        F.when(ok, J.get("v", "$.lid", "string")).alias("lid"),
        F.when(ok, lat_longs).otherwise(F.array().cast("array<string>")).alias("lat_longs"),
        F.when(ok, F.size(lat_longs).cast("bigint")).alias("interaction_count"),
        status.alias("status"), DELIVERY, *keep,
    )


def viewer_interactions(captures: DataFrame) -> DataFrame:
    return first_delivery(viewer_interaction_rows(captures))


VIDEO_METADATA_FIELDS = [
    ("is_hds", "boolean"), ("is_live_stream", "boolean"), ("rotation", "int"),
    ("aspect_ratio", "double"), ("hd_src", "string"), ("sd_src", "string"),
    ("hd_src_no_ratelimit", "string"), ("stream_type", "string"),
    ("live_routing_token", "string"), ("projection", "string"),
]


def video_metadata_rows(captures: DataFrame) -> DataFrame:
    """Player metadata, typed; ``malformed`` without a parsable body and a video id."""
    rows = _of_kind(captures, VIDEO_META).select(
        "capture_id", "capture_date", F.col("captured_at").alias("r_time"),
        J.parse("body").alias("v"), DELIVERY,
    )
    vid = J.get("v", "$.video_id", "string")
    status = F.when(F.col("v").isNotNull() & (F.coalesce(vid, F.lit("")) != ""), F.lit(OK)).otherwise(F.lit(MALFORMED))
    return rows.select(
        "capture_id", "capture_date", "r_time",
        _when_ok(status, vid).alias("video_id"),
        *[_when_ok(status, J.get("v", f"$.{name}", t)).alias(name) for name, t in VIDEO_METADATA_FIELDS],
        status.alias("status"), DELIVERY,
    )


def video_metadata(captures: DataFrame) -> DataFrame:
    return first_delivery(video_metadata_rows(captures))


# --------------------------------------------------------------------------
# Video pages: loose key/value pairs
# --------------------------------------------------------------------------

def page_key_values(captures: DataFrame) -> DataFrame:
    """``(capture_id, key, value)`` of every detail and post-broadcast page.

    The last occurrence of a repeated key is kept inside each row: pairs are
    sorted by key and then by position, latest first, and the first pair of
    each key is kept (n log n in the number of pairs, no shuffle).
    """
    pages = only_first_delivery(_of_kind(captures, VIDEO_DETAIL, VIDEO_PAGE).select("capture_id", "body", DELIVERY))
    ranked = F.array_sort(F.transform(
        P.pair_tokens("body"),
        lambda tok, i: F.struct(P.pair_key(tok).alias("k"), (-i).alias("neg_pos"), P.pair_value(tok).alias("v")),
    ))
    last_per_key = F.filter(
        F.col("r"), lambda p, i: (i == 0) | (p["k"] != F.get(F.col("r"), i - 1)["k"])
    )
    pairs = pages.select("capture_id", ranked.alias("r")).select("capture_id", F.explode(last_per_key).alias("pair"))
    return pairs.select("capture_id", F.col("pair.k").alias("key"), F.col("pair.v").alias("value"))


ENGAGEMENT_REQUIRED = ["isLiveVOD", "video_id", "permalink", "ownerid", "ownerName", "servertime"]

ENGAGEMENT_COLUMNS = [
    "capture_id", "video_id", "capture_date", "r_time", "videoid", "video_link", "owner_id",
    "owner_name", "server_time", "is_live_vod", "is_live_streaming", "is_page", "source",
    "location", "post_id", "comment_count", "like_count", "share_count", "status",
]

ENGAGEMENT_STRING_COLUMNS = [
    "capture_id", "video_id", "videoid", "video_link", "owner_id", "owner_name", "source",
    "location", "post_id", "status",
]


def engagement_rows(captures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Engagement rows from detail pages (repeats kept).

    A tombstone page is ``unavailable``; a page missing one of the six required
    keys is ``malformed``; only ``ok`` rows carry page fields.
    """
    pages = _of_kind(captures, VIDEO_DETAIL).select(
        "capture_id", "video_id", "capture_date", F.col("captured_at").alias("r_time"),
        P.is_tombstone("body").alias("tomb"), P.pair_tokens("body").alias("t"), DELIVERY, *keep,
    )
    t = F.col("t")
    complete = None
    for key in ENGAGEMENT_REQUIRED:
        has = P.page_has(t, key)
        complete = has if complete is None else (complete & has)
    status = (F.when(F.col("tomb"), F.lit(UNAVAILABLE))
              .when(complete, F.lit(OK)).otherwise(F.lit(MALFORMED)))

    def val(key: str) -> Column:
        return _when_ok(F.col("status"), P.page_value(t, key))

    return pages.withColumn("status", status).select(
        "capture_id", "video_id", "capture_date", "r_time",
        val("video_id").alias("videoid"),
        val("permalink").alias("video_link"),
        val("ownerid").alias("owner_id"),
        val("ownerName").alias("owner_name"),
        whole_number(val("servertime")).alias("server_time"),
        flag(val("isLiveVOD")).alias("is_live_vod"),
        flag(val("islivestreaming")).alias("is_live_streaming"),
        flag(val("isPage")).alias("is_page"),
        val("source").alias("source"),
        val("location").alias("location"),
        val("fluentContentToken").alias("post_id"),
        whole_number(val("commentcount")).alias("comment_count"),
        whole_number(val("likecount")).alias("like_count"),
        whole_number(val("sharecount")).alias("share_count"),
        "status", DELIVERY, *keep,
    )


def engagement_snapshots(captures: DataFrame) -> DataFrame:
    return first_delivery(engagement_rows(captures))


POST_BROADCAST_URL_FIELDS = ["hd_src_no_ratelimit", "sd_src_no_ratelimit", "sd_src", "hd_src", "video_url"]

POST_BROADCAST_COLUMNS = [
    "capture_id", "video_id", "capture_date", "r_time", "video_link", "videoid", "comment_count",
    "view_count", "like_count", "share_count", "is_page", "is_live_streaming", "is_live_vod",
    "owner_name", *POST_BROADCAST_URL_FIELDS, "status",
]


def post_broadcast_rows(captures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Post-broadcast page rows (repeats kept), with the full media source URLs."""
    pages = _of_kind(captures, VIDEO_PAGE).select(
        "capture_id", "video_id", "capture_date", F.col("captured_at").alias("r_time"),
        F.col("url").alias("video_link"), "body",
        P.is_tombstone("body").alias("tomb"), P.pair_tokens("body").alias("t"), DELIVERY, *keep,
    )
    t = F.col("t")
    status = F.when(F.col("tomb"), F.lit(UNAVAILABLE)).otherwise(F.lit(OK))

    def val(key: str) -> Column:
        return _when_ok(F.col("status"), P.page_value(t, key))

    return pages.withColumn("status", status).select(
        "capture_id", "video_id", "capture_date", "r_time", "video_link",
        val("video_id").alias("videoid"),
        whole_number(val("commentcount")).alias("comment_count"),
        whole_number(val("viewCount")).alias("view_count"),
        whole_number(val("likecount")).alias("like_count"),
        whole_number(val("sharecount")).alias("share_count"),
        flag(val("isPage")).alias("is_page"),
        flag(val("islivestreaming")).alias("is_live_streaming"),
        flag(val("isLiveVOD")).alias("is_live_vod"),
        val("ownerName").alias("owner_name"),
        *[_when_ok(F.col("status"), P.quoted_value("body", k)).alias(k) for k in POST_BROADCAST_URL_FIELDS],
        "status", DELIVERY, *keep,
    )


def post_broadcast_snapshots(captures: DataFrame) -> DataFrame:
    return first_delivery(post_broadcast_rows(captures))


def post_broadcast_checks(captures: DataFrame) -> DataFrame:
    """When each post-broadcast page was fetched, and its link, without reading page bodies."""
    pages = captures.filter(F.col("kind") == VIDEO_PAGE)
    return first_delivery(pages.select(
        "capture_id", "video_id", "capture_date", F.col("captured_at").alias("r_time"),
        F.col("url").alias("video_link"), delivery_order(captures, "captured_at", "video_id", "url")))


# --------------------------------------------------------------------------
# Deep key search over JSON responses
# --------------------------------------------------------------------------

DEFAULT_SEARCH_KEYS = ["lid", "level", "videoID", "name"]


def find_json_keys(captures: DataFrame, keys: list[str] | None = None,
                   kinds: tuple[str, ...] = (LIVE_MAP, VIEWERS)) -> DataFrame:
    """Find ``keys`` at any depth of guarded JSON responses.

    For each key, searching a node gives the node's own value when it is an
    object holding the key (an object's own key hides deeper ones).
    Otherwise it gives the result of the last child that yields one, taking
    an object's children in sorted key order and an array's in position
    order.  Strings come back as they are, other values as their JSON text,
    and JSON null as NULL.  Bodies that do not parse give no rows.

    Each document is searched within its row.
    """
    keys = keys or DEFAULT_SEARCH_KEYS
    docs = _of_kind(captures, *kinds).select("capture_id", J.after_guard("body").alias("text"), DELIVERY)
    parsed = docs.filter(J.parse("text").isNotNull())
    found = parsed.select("capture_id", key_search(keys)("text").alias("found"), DELIVERY)
    value = J.parse("value")
    return first_delivery(found).select("capture_id", F.explode("found").alias("key", "value")).select(
        "capture_id", "key",
        F.when(F.schema_of_variant(value) == "STRING", J.get(value, "$", "string"))
         .when(~F.is_variant_null(value), F.to_json(value)).alias("value"))
