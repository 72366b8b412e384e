"""Health of the archives: parse outcomes, lateness, collector output and changes of format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.functions import json as J
from capstan.functions import pages as P
from capstan.functions.delivery import DELIVERY, delivery_order, first_delivery, without_redeliveries
from capstan.functions.history import with_previous
from capstan.functions.jsonfields import json_fields
from capstan.operators.live import (ENGAGEMENT_REQUIRED, LIVE_MAP, MALFORMED, OK, UNAVAILABLE,
                                    VIDEO_DETAIL, VIDEO_META, VIDEO_PAGE, VIEWERS, parsed_live_maps)
from capstan.operators.listings import LISTING, page_facts


def capture_status(captures: DataFrame) -> DataFrame:
    """The parse outcome of every live capture row, with the same rules as the
    projections: ``ok``, ``unavailable`` or ``malformed``."""
    kind, body = F.col("kind"), F.col("body")
    guarded_json = J.parse(J.after_guard(body))
    tokens = P.pair_tokens(body)
    detail_complete = None
    for key in ENGAGEMENT_REQUIRED:
        has = P.page_has(tokens, key)
        detail_complete = has if detail_complete is None else (detail_complete & has)
    meta = J.parse(body)
    meta_vid = J.get(meta, "$.video_id", "string")
    status = (
        F.when(kind == LIVE_MAP, F.when(guarded_json.isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK)))
        .when(kind == VIEWERS,
              F.when(~body.startswith("for"), F.lit(UNAVAILABLE))
               .when(guarded_json.isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK)))
        .when(kind == VIDEO_META,
              F.when(meta.isNotNull() & (F.coalesce(meta_vid, F.lit("")) != ""), F.lit(OK)).otherwise(F.lit(MALFORMED)))
        .when(kind == VIDEO_DETAIL,
              F.when(P.is_tombstone(body), F.lit(UNAVAILABLE))
               .when(detail_complete, F.lit(OK)).otherwise(F.lit(MALFORMED)))
        .when(kind == VIDEO_PAGE,
              F.when(P.is_tombstone(body), F.lit(UNAVAILABLE)).otherwise(F.lit(OK)))
    )
    return captures.select("capture_id", "kind", "capture_date", "video_id", status.alias("status"),
                           delivery_order(captures))


def capture_status_report(captures: DataFrame) -> DataFrame:
    """Per kind and day folder: captures, repeated deliveries and parse outcomes."""
    per_capture = capture_status(captures).groupBy("kind", "capture_date", "capture_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min_by("status", DELIVERY).alias("status")
    )

    def count_of(s: str) -> Column:
        return F.count(F.when(F.col("status") == s, F.lit(1)))

    return per_capture.groupBy("kind", "capture_date").agg(
        F.count(F.lit(1)).alias("captures"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("redelivered"),
        count_of(OK).alias("ok"), count_of(UNAVAILABLE).alias("unavailable"),
        count_of(MALFORMED).alias("malformed"),
    )


def late_arrivals(captures: DataFrame, lateness: int = 3600) -> DataFrame:
    """Per kind and day folder: rows, rows later than ``lateness`` seconds and the
    largest delay, every delivery counted."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("captured_at")
    return captures.groupBy("kind", "capture_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_us > F.lit(lateness * 1_000_000), F.lit(1))).alias("late_rows"),
        (F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def daily_distinct_videos_approx(snapshot_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct videos on the map per day folder (HyperLogLog++).

    The sketch is merged across partitions, so no id set is ever gathered in
    one place; repeated deliveries do not change a distinct count.
    """
    ok = snapshot_rows.filter((F.col("status") == OK) & (F.col("video_id") != ""))
    return ok.groupBy("capture_date").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("distinct_videos")
    )


def viewer_count_quantiles_approx(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of viewer counts per map level."""
    ok = snapshots.filter((F.col("status") == OK) & F.col("viewer_count").isNotNull()
                          & F.col("level").isNotNull())
    q = F.percentile_approx("viewer_count", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("level").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "level", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def live_map_poll_summary(captures: DataFrame) -> DataFrame:
    """Per day folder and map level: polls, broken and empty polls, streams and videos."""
    polls = first_delivery(captures.filter(F.col("kind") == LIVE_MAP).select(
        "capture_id", "capture_date", "level", J.parse(J.after_guard("body")).alias("v"),
        delivery_order(captures),
    ).select(
        "capture_id", "capture_date", "level",
        F.col("v").isNull().alias("broken"),
        F.transform(J.get("v", "$.payload.streams", "array<variant>"),
                    lambda s: J.get(s, "$.videoID", "string")).alias("ids"),
        DELIVERY,
    ))
    n = F.when(F.col("ids").isNull(), F.lit(0)).otherwise(F.size("ids"))
    parsed = ~F.col("broken")
    key = ["capture_date", "level"]
    per_poll = polls.groupBy(*key).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("broken"), F.lit(1))).alias("broken_polls"),
        F.count(F.when(parsed & (n == 0), F.lit(1))).alias("empty_polls"),
        F.sum(F.when(parsed, n).otherwise(F.lit(0))).cast("bigint").alias("streams"),
        F.coalesce(F.max(F.when(parsed, n)), F.lit(0)).cast("int").alias("max_streams"),
    )
    videos = polls.select(*key, F.explode("ids").alias("video_id")).filter(
        F.col("video_id") != ""
    ).groupBy(*key).agg(F.count_distinct("video_id").alias("distinct_videos"))
    joined = per_poll.join(
        videos.withColumnRenamed("capture_date", "d").withColumnRenamed("level", "l"),
        (F.col("capture_date") == F.col("d")) & F.col("level").eqNullSafe(F.col("l")), "left",
    )
    return joined.select(
        *key, "polls", "broken_polls", "empty_polls", "streams",
        F.coalesce(F.col("distinct_videos"), F.lit(0)).alias("distinct_videos"), "max_streams",
    )


def collection_outages(captures: DataFrame, silence: int = 2500) -> DataFrame:
    """Times without any live-map poll of a level for more than ``silence`` seconds, and
    how many videos that level shows both before and after.

    No map of the level falls into an outage.  So the videos live through it are those
    first shown before it, less those last shown before it: a running count over
    first and last sightings, kept per day with totals carried over.
    """
    maps = parsed_live_maps(captures).filter(F.col("row_level").isNotNull())
    polls = captures.filter((F.col("kind") == LIVE_MAP) & F.col("level").isNotNull()).select("level", "captured_at").distinct()
    gaps = with_previous(polls.withColumn("capture_id", F.lit("")), "level", "captured_at", "captured_at").filter(
        F.unix_micros("captured_at") - F.unix_micros("previous") > silence * 1_000_000).select(
        "level", F.col("previous").alias("at"), F.col("captured_at").alias("gap_end"))
    videos = F.transform(J.get("v", "$.payload.streams", "array<variant>"), lambda s: J.get(s, "$.videoID", "string"))
    shown = maps.select(F.col("row_level").alias("level"), "r_time", F.explode(videos).alias("video_id")).filter(
        "video_id != ''").groupBy("level", "video_id").agg(F.min("r_time").alias("first"), F.max("r_time").alias("last"))
    changes = shown.select("level", F.explode(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("n")), F.struct(F.col("last").alias("at"), F.lit(-1).alias("n")))).alias("c"))
    events = changes.groupBy("level", F.col("c.at").alias("at")).agg(F.sum("c.n").alias("n")).unionByName(
        gaps, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    in_day = Window.partitionBy("level", "day").orderBy("at", F.col("gap_end").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("level").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("level", "day").agg(F.sum("n").alias("of_day")).select(
        "level", "day", F.sum("of_day").over(earlier).alias("before"))
    none = F.lit(0).cast("bigint")
    return events.withColumn("here", F.sum("n").over(in_day)).filter("gap_end is not null").join(carried, ["level", "day"]).select(
        "level", F.col("at").alias("gap_start"), "gap_end",
        F.floor((F.unix_micros("gap_end") - F.unix_micros("at")) / 1_000_000).alias("gap_seconds"),
        (F.coalesce("before", none) + F.coalesce("here", none)).alias("live_videos"))


def response_field_history(tables: list[DataFrame], listing_captures: DataFrame) -> DataFrame:
    """Per kind of capture, every JSON field with each type it was sent with: in how
    many captures, and first and last when.

    ``tables`` hold captures whose body is JSON, after a guard for live maps and
    viewers.  Of listing pages, the data embedded in the page is read.  Bodies
    without JSON give nothing, and repeated deliveries count once.
    """
    guarded = F.col("kind").isin(LIVE_MAP, VIEWERS)
    documents = page_facts(without_redeliveries(listing_captures), LISTING, None).select(
        F.lit(LISTING).alias("kind"), "captured_at", F.col("f.meta_content").alias("text"))
    for captures in [*tables, listing_captures.filter(~F.col("kind").eqNullSafe(LISTING))]:
        documents = documents.unionByName(without_redeliveries(captures).select(
            "kind", "captured_at", F.when(guarded, J.after_guard("body")).otherwise(F.col("body")).alias("text")))
    found = documents.filter(J.parse("text").isNotNull()).select(
        "kind", "captured_at", F.explode(json_fields("text")).alias("field"))
    return found.groupBy("kind", "field.path", "field.type").agg(
        F.count("*").alias("captures"), F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"))
