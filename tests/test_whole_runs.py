"""As-of joins, exact medians and the whole runs that use them, on invented rows."""

from __future__ import annotations

import json
import random
import statistics

from capture_builders import live_rows, ts
from pyspark.sql import functions as F

from capstan.functions.history import with_latest
from capstan.functions.medians import exact_medians
from capstan.operators import live as L
from capstan.operators import monitoring as M
from capstan.operators import profiles as P
from capstan.operators import quality as Q
from capstan.operators.topics import hashtags
from capstan.plans import profiles
from capstan.sources.tables import TABLE_SCHEMAS

GUARD = "for (;;);"


def test_exact_medians(spark):
    rng = random.Random(1)
    values = {k: [rng.choice([rng.uniform(-5, 5), float(rng.randint(-3, 3))]) for _ in range(n)]
              for k, n in enumerate([1, 2, 3, 10, 501, 1000])}
    rows = spark.createDataFrame([(k, v) for k, own in values.items() for v in [*own, None]] + [(9, None)], "k int, v double")
    got = {r.k: r.median for r in exact_medians(rows, "k", "v").collect()}
    assert got == {k: statistics.median(own) for k, own in values.items()}


def test_latest_fact_before_each_question(spark):
    rng = random.Random(2)
    at = lambda: ts(f"2026-03-0{rng.randint(1, 3)}T{rng.choice([0, 1, 5, 23]):02}:{rng.choice([0, 30]):02}:00")
    facts = [(rng.choice("ab"), at(), k, rng.choice([None, k])) for k in range(60)]
    asked = [(rng.choice("abc"), at(), k) for k in range(80)]
    got = with_latest(spark.createDataFrame(asked, "key string, time timestamp, id int"),
                      spark.createDataFrame(facts, "key string, time timestamp, n int, value int"), "key", "time", ["n"], "value")
    for r in got.collect():
        known = [(t, n, v) for k, t, n, v in facts if k == r.key and t <= asked[r.id][1] and v is not None]
        assert r.value == (max(known)[2] if known else None)
    assert got.count() == len(asked)


def test_audience_distance(spark):
    stream = lambda lat: GUARD + json.dumps({"payload": {"streams": [{"videoID": "v", "lat": lat, "long": 0}]}})
    viewers = lambda *lats: GUARD + json.dumps({"payload": {"lat_longs": [{"lat": x, "long": 0} for x in lats]}})
    caps = live_rows(spark, [
        ("a", "viewers", None, "2026-03-01T00:00:00", "v", viewers(50)),  # before any position
        ("m1", "live_map", None, "2026-03-01T01:00:00", None, stream(0)),
        ("m2", "live_map", None, "2026-03-03T01:00:00", None, stream(None)),  # no position: the earlier one stands
        ("b", "viewers", None, "2026-03-03T02:00:00", "v", viewers(1, 2, "3", None)),
        ("b", "viewers", None, "2026-03-03T02:00:00", "v", viewers(1, 2, "3", None)),
        ("b", "viewers", None, "2026-03-03T02:00:00", "v", viewers(6)),
        ("c", "viewers", None, "2026-03-03T03:00:00", None, viewers(1)),
        ("d", "viewers", None, "2026-03-03T03:00:00", "w", viewers(1)),
        ("e", "viewers", None, "2026-03-03T03:00:00", "v", "<html>gone</html>")])
    degree = 6371 * 3.141592653589793 / 180
    (r,) = M.audience_distance(L.viewer_interaction_rows(caps), L.live_snapshots(caps)).collect()
    assert (r.video_id, r.captures, r.locations) == ("v", 2, 3)
    assert [round(x / degree, 9) for x in (r.avg_km, r.median_km, r.max_km)] == [3, 2, 6]


def test_video_lifecycle(spark):
    gone, page = "<p>This content is no longer available</p>", '<script>({"video_id":"v","viewCount":%d,"likecount":%d,"z":0})</script>'
    stream = GUARD + '{"payload":{"streams":[{"videoID":"v","startTime":1772323200,"viewerCount":"7"},{"videoID":"w"}]}}'
    caps = live_rows(spark, [
        ("m", "live_map", None, "2026-03-01T01:00:00", None, stream),
        ("p", "video_page", "u", "2026-03-02T00:00:00", "v", page % (5, 9)),
        ("p", "video_page", "u", "2026-03-02T00:00:00", "v", page % (8, 1)),
        ("q", "video_page", "u", "2026-03-03T00:00:00", "v", gone),
        ("d", "video_detail", None, "2026-03-04T00:00:00", "v", "<p>broken</p>")])
    media = spark.createDataFrame([("video", "v", 3), ("video", "v", 4), ("post", "v", 9)], "owner_kind string, owner_key string, length long")
    got = {r.video_id: tuple(r)[4:] for r in M.video_lifecycle(
        L.live_snapshots(caps), L.engagement_rows(caps), L.post_broadcast_rows(caps), media).collect()}
    naive = ts("2026-03-02T00:00:00").replace(tzinfo=None)
    assert got == {"v": (7.0, naive, 8, 9, None, None, True, 2, 7), "w": (None,) * 7 + (0, 0)}


def test_account_engagement_follows_the_newest_capture(spark, tmp_path):
    def timeline(capture_id, at, *nodes):
        body = json.dumps({"media": {"nodes": [{"code": c, "owner": {"id": o}, "likes": {"count": n}} for c, o, n in nodes]}})
        return capture_id, "timeline_page", ts(at), "s", "1", "u", None, 1, None, body

    data = f"{tmp_path}/profile_captures.parquet"
    spark.createDataFrame([timeline("b", "2026-03-02T00:00:00", ("x", "1", 5), ("y", "1", 5), ("x", "1", 6), (None, "1", 9), ("z", None, 9))],
                          TABLE_SCHEMAS["profile_captures"]).write.parquet(data)
    run = lambda: [tuple(r) for r in profiles.account_engagement(spark, str(tmp_path), f"{tmp_path}/posts").select(
        "user_id", "posts", "likes", "top_code", "top_likes").collect()]
    assert run() == run() == [("1", 2, 11, "x", 6)]
    # A late capture of older counts changes nothing; a newer one counts, even with fewer likes.
    spark.createDataFrame([timeline("a", "2026-03-01T00:00:00", ("y", "1", 90)), timeline("c", "2026-03-03T00:00:00", ("x", "1", 5))],
                          TABLE_SCHEMAS["profile_captures"]).write.mode("append").parquet(data)
    assert run() == [("1", 2, 10, "x", 5)]
    assert P.timeline_posts(spark.read.parquet(data).filter(F.lit(False))).count() == 0


def test_outages_count_videos_shown_before_and_after(spark):
    def poll(name, at, level, *videos):
        body = GUARD + json.dumps({"payload": {"streams": [{"videoID": v} for v in videos]}})
        return name, "live_map", None, ts(at), ts(at).date(), None, level, ts(at), body

    rows = [poll("a", "2026-03-01T10:00:00", 1, "x", "y", ""), poll("a", "2026-03-01T10:00:00", 1, "x", "y", ""),
            poll("b", "2026-03-01T10:41:40", 1, "y", "z"),  # exactly 2,500 seconds later
            poll("c", "2026-03-03T00:00:00", 1, "x", "z"), poll("d", "2026-03-03T02:00:00", 1, "z"),
            poll("e", "2026-03-02T00:00:00", 2, "x"), poll("f", "2026-03-02T00:00:00", None, "x")]
    got = Q.collection_outages(spark.createDataFrame(rows, TABLE_SCHEMAS["live_captures"])).collect()
    assert sorted((r.level, r.gap_start.isoformat()[5:16], r.gap_seconds, r.live_videos) for r in got) == [
        (1, "03-01T10:41", 134300, 2), (1, "03-03T00:00", 7200, 1)]


def test_hashtags(spark):
    texts = ["#Ka and #ka", "#a#b", "##a", "#_ #", "#Été_1, #ñandú!", None, "a#b-c"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(hashtags("t").alias("tags")).collect()
    assert [r.tags for r in rows] == [["ka"], ["a", "b"], ["a"], [], ["été_1", "ñandú"], None, ["b"]]
