"""Old CSV series, answered follow-ups and places by hour.  All rows are made up for the tests."""

from __future__ import annotations

import json

from capstan.operators import live
from capstan.plans import live as live_runs
from capture_builders import ts


def sightings(spark, rows):
    return spark.createDataFrame(
        [(f"c{k}", 0, ts(at), ts(at).date(), video, lat, lon, count, status) for k, (at, video, lat, lon, count, status) in enumerate(rows)],
        "capture_id string, pos int, r_time timestamp, capture_date date, video_id string, lat double, lon double, viewer_count double, status string")


def test_places_by_hour(spark):
    rows = [("2026-03-01T10:59:59", "b", -0.5, 180.0, 7.0, "ok"), ("2026-03-01T10:00:00", "b", -0.1, -179.5, 9.0, "ok"),
            ("2026-03-01T10:30:00", "a", -1.0, -180.0, 9.0, "ok"), ("2026-03-01T10:30:00", "c", -0.2, -180.0, None, "ok"),
            ("2026-03-01T11:00:00", "c", 90.0, 0.0, None, "ok"), ("2026-03-01T11:00:00", "c", 90.5, 0.0, 1.0, "ok"),
            ("2026-03-01T11:00:00", "", 1.0, 0.0, 1.0, "ok"), ("2026-03-01T11:00:00", "d", 1.0, None, 1.0, "ok"),
            ("2026-03-01T11:00:00", "d", 1.0, 1.0, 1.0, "malformed")]
    got = {(r.lat_cell, r.lon_cell): (r.videos, r.viewers, r.top_video) for r in live.live_place_hours(sightings(spark, rows)).collect()}
    assert got == {(-1, -180): (3, 18.0, "a"), (90, 0): (1, 0.0, None)}


def test_answered_followups(spark, data_root):
    captures = live_runs._captures(spark, f"{data_root}/sf0.001")
    got = {(r.capture_date, r.kind): r for r in live.followup_coverage(live.live_snapshots(captures), captures).collect()}
    answers, waits = {}, {}
    for r in captures.select("kind", "video_id", "captured_at").collect():
        answers.setdefault((r.kind, r.video_id), []).append(r.captured_at)
    for r in live.live_snapshots(captures).filter("status = 'ok' and video_id != ''").collect():
        for kind in ["video_meta", "video_detail"] + ["viewers"] * ((r.viewer_count or 0) > 10):
            late = [(t - r.r_time).total_seconds() for t in answers.get((kind, r.video_id), [])]
            waits.setdefault((r.capture_date, kind), []).append(min((w for w in late if 0 <= w <= 2500), default=None))
    assert got.keys() == waits.keys()
    for key, own in waits.items():
        answered = [w for w in own if w is not None]
        assert (got[key].requests, got[key].answered, got[key].max_wait) == (len(own), len(answered), max(answered, default=None))
        assert not answered or abs(got[key].avg_wait - sum(answered) / len(answered)) < 1e-6
