"""Nightly facts, the shared data set and the field inventory, on invented captures."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json

from capture_builders import LIVE_SCHEMA, live_rows, ts
from pyspark.sql import functions as F

from capstan.functions.jsonfields import fields
from capstan.operators import facts as N
from capstan.operators.quality import response_field_history
from capstan.operators.release import measured_history, observations
from capstan.sources.tables import TABLE_SCHEMAS

GUARD = "for (;;);"


def live_map(*viewers):
    return GUARD + json.dumps({"payload": {"streams": [{"videoID": "v", "viewerCount": n} for n in viewers]}})


def replay(likes, views):
    return f'<script>{{"a":1,"likecount":{likes},"viewCount":{views},"b":1}}</script>'


def arrivals(spark, rows):
    """Captures of 1 March unless the id names another day: (id, kind, day of arrival, video, body)."""
    at = lambda day: ts(f"2026-03-0{day}T10:00:00")
    return spark.createDataFrame(
        [(i, kind, None, at(1), at(2 if "other" in (i or "") else 1).date(), video, None, at(day), body) for i, kind, day, video, body in rows],
        LIVE_SCHEMA)


def test_nightly_loads(spark, tmp_path):
    rows = arrivals(spark, [
        ("m1", "live_map", 1, None, live_map(5, "7")), ("m1", "live_map", 2, None, live_map(99)),  # a second body is too late
        ("m2", "live_map", 3, None, live_map("")), ("m/other", "live_map", 1, None, live_map(1)),
        ("p", "video_page", 2, "v", replay(4, 10)), ("p", "video_page", 3, "v", replay(4, 10)),  # the same page again
        ("q", "video_page", 4, "", replay(9, 9)), ("bad", "live_map", 1, None, GUARD + "{"), ("bad", "live_map", 4, None, live_map(50))])
    path, day = str(tmp_path), lambda k: dt.date(2026, 3, k)
    stored = lambda: {(r.capture_date.day, r.video_id): tuple(r[2:]) for r in N.read_facts(spark, path).select(
        "capture_date", "video_id", "sightings", *N.LARGEST, "first_load", "last_load").collect()}
    for k in (1, 2):
        N.load_arrivals(rows, day(k), path)
    half = {(1, "v"): (2, 7.0, 4, None, 10, day(1), day(2)), (2, "v"): (1, 1.0, None, None, None, day(1), day(1))}
    assert stored() == half
    N.load_arrivals(rows, day(2), path)
    assert stored() == half
    for k in (3, 4, 3):
        N.load_arrivals(rows, day(k), path)
    assert stored() == half | {(1, "v"): (3, 7.0, 4, None, 10, day(1), day(3))}


def test_many_nights_from_stored_observations(spark, tmp_path):
    rows = arrivals(spark, [
        ("m", "live_map", 1, None, live_map()), ("m", "live_map", 2, None, live_map(8)),  # the first map has no streams
        (None, "live_map", 2, None, live_map(2)), (None, "live_map", 3, None, live_map(4)),
        ("p", "video_page", 1, "v", replay(4, 10)), ("p", "video_page", 2, "v", replay(5, 9)), ("p", "video_page", 3, "v", replay(5, 9)),
        ("q", "video_page", 3, None, replay(7, 7)), ("e", "video_page", 3, "w", None), ("d", "video_detail", 3, "w", "")])
    once, nightly, day = f"{tmp_path}/once", f"{tmp_path}/nightly", lambda k: dt.date(2026, 3, k)
    observed = N.store_observations(rows, once, "all")
    unreadable = rows.withColumn("body", F.raise_error(F.lit("read again")).cast("string"))
    for k in (1, 2, 3):
        N.load_arrivals(unreadable, day(k), once, observed)
        N.load_arrivals(rows, day(k), nightly)
    stored = lambda path: sorted(tuple(r) for r in N.read_facts(spark, path).select(
        "video_id", "sightings", *N.LARGEST, "first_load", "last_load").collect())
    assert stored(once) == stored(nightly) == [("v", 1, 2.0, 5, None, 10, day(1), day(2)), ("w", 0, None, None, None, None, day(3), day(3))]


def test_shared_data_set(spark):
    caps = live_rows(spark, [
        ("m", "live_map", None, "2026-03-01T00:00:00", None, live_map(3, 4)),
        ("w", "viewers", None, "2026-03-01T00:00:09.9", "v", GUARD + '{"payload":{"lat_longs":[1,2]}}'),
        ("p", "video_page", "u", "2026-03-02T00:00:00", "v", replay(1, 2)), ("p", "video_page", "u", "2026-03-02T00:00:00", "v", replay(1, 2)),
        ("p", "video_page", "u", "2026-03-02T00:00:00", "v", replay(1, 3)), ("x", "viewers", None, "2026-03-01T00:00:00", "v", "gone")])
    key = hmac.new(hashlib.sha256(b"made up").digest(), b"v", "sha256").hexdigest()
    got = sorted(map(tuple, measured_history(caps, "made up").collect()), key=str)
    assert got == sorted([(key, "live_map", 0, 3.0, *[None] * 5), (key, "live_map", 0, 4.0, *[None] * 5),
                          (key, "viewers", 9, None, 2, *[None] * 4), (key, "video_page", 86400, None, None, None, 1, None, 2),
                          (key, "video_page", 86400, None, None, None, 1, None, 3)], key=str)


def test_shared_data_set_reads_each_kind_once(spark):
    page = (None, "video_page", "u", "2026-03-02T00:00:00", "v", replay(1, 2))
    caps = live_rows(spark, [page, page, ("p", *page[1:]), (*page[:5], None), (*page[:5], None), (*page[:4], None, page[5]),
                             ("d", "video_detail", None, "2026-03-02T00:00:00", "v", ""), ("w", "viewers", None, "2026-03-02T00:00:00", "v", None)])
    got = sorted(((r.kind, r.seconds, r.like_count, r.view_count) for r in measured_history(caps, "made up").collect()), key=str)
    assert got == [("video_page", 0, 1, 2), ("video_page", 0, 1, 2), ("video_page", 0, None, None)]
    assert observations(caps)._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 4


def test_field_inventory(spark):
    assert fields('[{"a.b": [[1, null], true], "": {"x": 1.5}, "k": 1, "k": "last"}]') == [
        ("[]", "object"), ("[].", "object"), ("[]..x", "number"), ("[].a.b", "array"), ("[].a.b[]", "array"),
        ("[].a.b[]", "boolean"), ("[].a.b[][]", "null"), ("[].a.b[][]", "number"), ("[].k", "string")]
    live = live_rows(spark, [("m", "live_map", None, "2026-03-01T00:00:00", None, live_map(3, "4")),
                             ("m", "live_map", None, "2026-03-01T00:00:00", None, live_map(3, "4")),
                             ("n", "live_map", None, "2026-03-02T00:00:00", None, GUARD + '{"payload": 1}'),
                             ("o", "video_detail", None, "2026-03-02T00:00:00", None, "<html>")])
    page = '<meta id="_bootstrap-room_options" content="{&quot;hostId&quot;: 1}">'
    listings = spark.createDataFrame([("l", "listing", "u", ts("2026-03-01T00:00:00"), "s", page),
                                      ("s", "listing_search", "u", ts("2026-03-01T00:00:00"), "s", page)], TABLE_SCHEMAS["listing_captures"])
    first, second = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    got = {(r.kind, r.path, r.type): (r.captures, r.first_seen, r.last_seen) for r in response_field_history([live], listings).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        ("live_map", "payload", "object"): 1, ("live_map", "payload", "number"): 1, ("live_map", "payload.streams", "array"): 1,
        ("live_map", "payload.streams[]", "object"): 1, ("live_map", "payload.streams[].videoID", "string"): 1,
        ("live_map", "payload.streams[].viewerCount", "number"): 1, ("live_map", "payload.streams[].viewerCount", "string"): 1,
        ("listing", "hostId", "number"): 1}
    assert got["live_map", "payload", "number"][1] == got["live_map", "payload", "number"][2]
    assert second - first == got["live_map", "payload", "number"][1] - got["live_map", "payload", "object"][1]
