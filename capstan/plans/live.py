"""Live-video runs: read ``live_captures`` (and ``media_files``) from a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the ones
that maintain a table write it under ``out_dir`` (by default a new folder under
the session's checkpoint root) and return what was written.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan import session as S
from capstan.operators import facts as N
from capstan.operators import live as L
from capstan.operators import monitoring as M
from capstan.operators import quality as Q
from capstan.operators import release
from capstan.operators import requests as R
from capstan.sources.sinks import append_captures, append_new, read_table_at, write_run
from capstan.sources.tables import read_table

# The run's point in time: the due-list run looks back from here.
AS_OF = dt.datetime(2026, 3, 14, 12, 0, 0, tzinfo=dt.timezone.utc)
DAYS = 7
COOLDOWN_SECONDS = 900
PAGE_HOST = "https://www.social.example"


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_captures")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or S.work_dir(spark, name)


# --- projections -----------------------------------------------------------

def live_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream sightings appended to the snapshot time series (by day)."""
    path = _out(spark, out_dir, "live_snapshots")
    captures = _captures(spark, data_dir).filter(F.col("kind") == L.LIVE_MAP)
    append_captures(L.live_snapshots(captures), captures, path, ["capture_date"])
    return read_table_at(spark, path, L.LIVE_SNAPSHOT_COLUMNS)


def video_id_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.video_id_log(L.live_snapshots(_captures(spark, data_dir)))


def live_followup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.live_followups(L.live_snapshots(_captures(spark, data_dir)), min_viewers=10)


def followup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    captures = _captures(spark, data_dir)
    return L.followup_coverage(L.live_snapshots(captures), captures)


def live_place_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.live_place_hours(L.live_snapshots(_captures(spark, data_dir)))


def viewer_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = _out(spark, out_dir, "viewer_interactions")
    df = L.viewer_interactions(_captures(spark, data_dir))
    append_new(df, path, ["capture_id"], ["capture_date"])
    return read_table_at(spark, path, df.columns)


def video_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.video_metadata(_captures(spark, data_dir))


def page_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.page_key_values(_captures(spark, data_dir))


def engagement_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = _out(spark, out_dir, "engagement_snapshots")
    append_new(L.engagement_snapshots(_captures(spark, data_dir)), path, ["capture_id"], ["capture_date"])
    return read_table_at(spark, path, L.ENGAGEMENT_COLUMNS)


def post_broadcast_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = _out(spark, out_dir, "post_broadcast_snapshots")
    append_new(L.post_broadcast_snapshots(_captures(spark, data_dir)), path, ["capture_id"], ["capture_date"])
    return read_table_at(spark, path, L.POST_BROADCAST_COLUMNS)


def find_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.find_json_keys(_captures(spark, data_dir), L.DEFAULT_SEARCH_KEYS)


# --- monitoring ------------------------------------------------------------

def recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.recent_days(_captures(spark, data_dir), AS_OF, DAYS)


def latest_video_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latest_video_metadata(L.video_metadata(_captures(spark, data_dir)))


def never_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.never_live(L.engagement_snapshots(_captures(spark, data_dir)))


def observation_span(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _captures(spark, data_dir)
    return M.observation_span(L.engagement_snapshots(c), L.post_broadcast_checks(c))


def first_complete_link(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _captures(spark, data_dir)
    return M.first_complete_link(L.engagement_snapshots(c), L.post_broadcast_checks(c))


def _state(captures: DataFrame) -> DataFrame:
    return M.video_state(
        L.live_snapshots(captures).filter((F.col("status") == L.OK) & (F.col("video_id") != "")),
        L.engagement_snapshots(captures),
        L.post_broadcast_checks(captures),
    )


def video_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _state(_captures(spark, data_dir))


def due_videos(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
               out_dir: str | None = None) -> DataFrame:
    """The main monitoring run: videos of the last seven day folders due for another look.

    Reads only the day folders up to ``as_of``.  Writes the due list, then the
    work list of page requests derived from it (``kind``, ``url``, ``context``
    with the video and day), and returns the due list as written.  Each run is
    stored under its ``as_of``; repeating one, after late pages arrived, takes the
    place of what was stored.
    """
    root = _out(spark, out_dir, "due_videos")
    recent = M.recent_days(_captures(spark, data_dir), as_of, DAYS)
    run = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H%M%SZ")
    written = write_run(M.due_videos(_state(recent), as_of, COOLDOWN_SECONDS, PAGE_HOST), f"{root}/due", run)
    # A page is asked for once per run, and again in a later run when due again.
    pages = written.groupBy(F.col("page_url").alias("url_text")).agg(
        F.max_by(F.struct("video_id", "capture_date"), F.struct("capture_date", "video_id")).alias("v")).select(
        "url_text", "v.*")
    write_run(R.to_requests(pages, L.VIDEO_PAGE, "{url_text}", ["video_id", "capture_date"], encode=False),
              f"{root}/requests", run)
    return written


def best_video_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.best_video_source(L.post_broadcast_snapshots(_captures(spark, data_dir)))


def missing_media(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = M.best_video_source(L.post_broadcast_snapshots(_captures(spark, data_dir)))
    return M.missing_media(sources, read_table(spark, data_dir, "media_files"))


def tombstoned_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tombstoned_videos(L.engagement_snapshots(_captures(spark, data_dir)))


def video_audience_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.video_audience_summary(L.live_snapshots(_captures(spark, data_dir)))


def video_engagement_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.video_engagement_delta(L.engagement_snapshots(_captures(spark, data_dir)))


def owner_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.owner_video_counts(L.engagement_snapshots(_captures(spark, data_dir)))


def audience_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    captures = _captures(spark, data_dir)
    return M.audience_distance(L.viewer_interaction_rows(captures), L.live_snapshots(captures))


def video_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole live-video run: each video from its first sighting to its replay, its removal and its files."""
    c = _captures(spark, data_dir)
    return M.video_lifecycle(L.live_snapshots(c), L.engagement_rows(c), L.post_broadcast_rows(c),
                             read_table(spark, data_dir, "media_files"))


def nightly_video_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts per day folder and video after all nightly loads, oldest first.

    A scheduled job calls ``load_arrivals`` for its own day instead; this run catches
    up on all days found in the table.
    """
    captures, path = _captures(spark, data_dir), _out(spark, out_dir, "video_facts")
    arrived = captures.filter(F.col("kind").isin(N.KINDS) & F.col("ingested_at").isNotNull())
    nights = sorted(arrived.select(F.to_date("ingested_at").alias("day")).distinct().collect())  # one row per night
    observed = N.store_observations(arrived, path, "all")
    for row in nights:
        N.load_arrivals(captures, row.day, path, observed)
    facts = N.read_facts(spark, path)
    if facts is None:
        facts = N.video_facts(N.observations(captures), dt.date.min)
    return facts.select("capture_date", "video_id", "sightings", *N.LARGEST, "first_load", "last_load")


def video_data_release(spark: SparkSession, data_dir: str, secret: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Write the measured history of all live videos to a folder of its own, to be shared.

    Videos keep their keys between releases with the same ``secret`` (by default the
    setting ``spark.capstan.release.key``).  Without one, a new secret is drawn and
    forgotten.  Rows are ordered by key, so their order tells nothing either.
    """
    secret = secret or spark.conf.get("spark.capstan.release.key", None) or secrets.token_hex(32)
    path = _out(spark, out_dir, "video_data_release")
    captures = _captures(spark, data_dir)
    seen = release.observations(captures).persist(StorageLevel.DISK_ONLY)
    try:
        seen.count()  # else the two uses of these rows would both start to make them
        rows = release.measured_history(captures, secret, seen)
        rows.hint("rebalance", "video_key").sortWithinPartitions("video_key", "seconds", "kind").write.parquet(path)
    finally:
        seen.unpersist()
    return spark.read.schema(rows.schema).parquet(path)


# --- archive health ----------------------------------------------------------

def capture_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.capture_status_report(_captures(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_arrivals(_captures(spark, data_dir), lateness=3600)


def daily_distinct_videos_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.daily_distinct_videos_approx(L.live_snapshots(_captures(spark, data_dir)))


def viewer_count_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.viewer_count_quantiles_approx(L.live_snapshots(_captures(spark, data_dir)))


def live_map_poll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.live_map_poll_summary(_captures(spark, data_dir))


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.collection_outages(_captures(spark, data_dir), silence=2500)


def viewer_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.viewer_location_summary(L.viewer_interactions(_captures(spark, data_dir)))
