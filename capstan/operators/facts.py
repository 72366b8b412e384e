"""One row of facts per day folder and video, kept up to date by nightly loads.

A load takes in what arrived on one day.  Late captures belong to older day
folders, so a load merges its own facts into those of every folder it touches and
writes these folders anew; all others stay as they are.

Captures are typed once, and what they show is stored by day of arrival; everything
after that works on these small rows.

Each load is stored as a run of its own (``capstan.sources.sinks.write_run``) and
builds only on earlier loads.  Repeating one, after a stop or by mistake, therefore
gives the same rows again and adds nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.functions.delivery import folder_bucket, row_hash
from capstan.functions.values import utc_date
from capstan.operators import live as L
from capstan.sources.sinks import read_runs, write_run

LARGEST = ["peak_viewers", "likes", "comments", "replay_views"]
KINDS = [L.LIVE_MAP, L.VIDEO_DETAIL, L.VIDEO_PAGE]
FACTS = ("capture_date date, video_id string, sightings bigint, peak_viewers double, likes bigint, comments bigint, "
         "replay_views bigint, first_load date, last_load date")
DELIVERIES = "delivery struct<capture_id: string, content: bigint>, bucket int"
ARRIVAL = ("delivery", "bucket", "arrived")


def merge_facts(facts: DataFrame) -> DataFrame:
    """Facts of several loads as one row per day folder and video."""
    return facts.groupBy("capture_date", "video_id").agg(
        F.sum("sightings").alias("sightings"), *[F.max(c).alias(c) for c in LARGEST],
        F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load"))


def observations(captures: DataFrame) -> DataFrame:
    """What ``captures`` show, typed: live sightings with their audience, and the counts
    on detail and replay pages.

    Each row names the delivery that brought it and the UTC date it arrived on.  A
    delivery that shows no video has a row without one, as later loads must know it too.
    """
    day = ["capture_date", F.when((F.col("status") == L.OK) & (F.col("video_id") != ""), F.col("video_id")).alias("video_id")]
    counts = [F.col("like_count").alias("likes"), F.col("comment_count").alias("comments")]
    none = F.lit(0).cast("bigint").alias("sightings")
    maps = captures.filter(F.col("kind") == L.LIVE_MAP).select("*", *_arrival(none))
    pages = captures.filter(F.col("kind").isin(L.VIDEO_DETAIL, L.VIDEO_PAGE)).select("*", *_arrival(row_hash(captures)))
    sighted = L.live_snapshots(maps, ARRIVAL).select(
        *ARRIVAL, *day, F.lit(1).cast("bigint").alias("sightings"), F.col("viewer_count").alias("peak_viewers"))
    details = L.engagement_rows(pages, ARRIVAL).select(*ARRIVAL, *day, none, *counts)
    replays = L.post_broadcast_rows(pages, ARRIVAL).select(*ARRIVAL, *day, none, *counts, F.col("view_count").alias("replay_views"))
    found = sighted.unionByName(replays, allowMissingColumns=True).unionByName(details, allowMissingColumns=True)
    return found.unionByName(maps.select(*ARRIVAL), allowMissingColumns=True)


def video_facts(observed: DataFrame, load: dt.date) -> DataFrame:
    """Facts that the observations of one load bring: live sightings, the largest
    audience, and the largest counts on detail and replay pages."""
    return merge_facts(observed.filter("video_id is not null").withColumns({"first_load": F.lit(load), "last_load": F.lit(load)}))


def _before(runs: DataFrame | None, load: dt.date | None) -> DataFrame | None:
    return runs if runs is None or load is None else runs.filter(F.col("run").cast("date") < F.lit(load))


def read_facts(spark: SparkSession, path: str, before: dt.date | None = None) -> DataFrame | None:
    """The facts after the last load (``before`` a given one): each day folder as last written."""
    stored = _before(read_runs(spark, f"{path}/facts", FACTS), before)
    if stored is None:
        return None
    newest = stored.groupBy(F.col("capture_date").alias("day")).agg(F.max("run").alias("newest"))
    return stored.join(newest, F.col("capture_date").eqNullSafe(F.col("day")) & (F.col("run") == F.col("newest"))).drop(
        "day", "newest", "run")


def _arrival(content: Column) -> list[Column]:
    """The columns ``ARRIVAL``.  What makes a delivery a repeat is the capture alone for
    live maps, and the whole row for pages."""
    return [F.struct(F.coalesce("capture_id", F.lit("")).alias("capture_id"), content.alias("content")).alias("delivery"),
            folder_bucket(), utc_date("ingested_at").alias("arrived")]


def store_observations(captures: DataFrame, path: str, run: str) -> DataFrame:
    """Store what ``captures`` show by day of arrival, for the loads of these days."""
    return write_run(observations(captures), f"{path}/observed", run, "arrived")


def load_arrivals(captures: DataFrame, load: dt.date, path: str, observed: DataFrame | None = None) -> None:
    """Take in the ``captures`` that arrived on the UTC date ``load``.

    A run that takes in many days stores their observations first and hands them over
    as ``observed``, so that it need not read the captures again for each day.

    Deliveries already taken in by earlier loads bring nothing.  They are looked up
    in a key index in buckets by archive folder, of which only those touched are read.
    """
    spark = captures.sparkSession
    if observed is None:
        start = dt.datetime.combine(load, dt.time(), dt.timezone.utc)
        observed = store_observations(captures.filter(
            (F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(start + dt.timedelta(days=1)))), path, str(load))
    new = observed.filter(F.col("arrived") == F.lit(load))
    known = _before(read_runs(spark, f"{path}/deliveries", DELIVERIES), load)
    if known is not None:
        buckets = [r.bucket for r in new.select("bucket").distinct().collect()]  # a bounded number of small integers
        new = new.join(known.filter(F.col("bucket").isin(buckets)).select("delivery"), "delivery", "left_anti")
    brought = write_run(video_facts(new, load), f"{path}/brought", str(load))
    earlier = read_facts(spark, path, load)
    if earlier is not None:
        touched = brought.select(F.col("capture_date").alias("day")).distinct()
        brought = merge_facts(brought.unionByName(
            earlier.join(touched, F.col("capture_date").eqNullSafe(F.col("day")), "left_semi")))
    taken_in = new.select("delivery", "bucket").distinct()
    with ThreadPoolExecutor(2) as jobs:  # two independent Spark jobs
        for done in [jobs.submit(write_run, brought, f"{path}/facts", str(load)),
                     jobs.submit(write_run, taken_in, f"{path}/deliveries", str(load), "bucket")]:
            done.result()
