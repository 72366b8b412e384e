"""Live-video projections on small invented captures."""

from __future__ import annotations

import datetime as dt

from capture_builders import live_rows, ts

from capstan.operators import live as L
from capstan.operators import monitoring as M

GUARD = "for (;;);"


def _map(streams_json: str, lid: str = "7") -> str:
    return GUARD + '{"lid": "%s", "payload": {"level": 1, "streams": %s}}' % (lid, streams_json)


def test_live_snapshots_rows_and_statuses(spark):
    caps = live_rows(spark, [
        ("m1", "live_map", "u", "2026-03-02T10:00:00", None,
         _map('[{"videoID": "v1", "viewerCount": "12.0", "lat": -1.0, "message": "caf\\u00e9 \\ud83d\\ude00"},'
              ' {"videoID": "v2", "viewerCount": ""}, {"name": "no id"}, {"videoID": "v3", "viewerCount": "abc"},'
              ' {"videoID": "v4", "viewerCount": 7}]')),
        ("m1", "live_map", "u", "2026-03-02T10:00:00", None,
         _map('[{"videoID": "v1", "viewerCount": "12.0", "lat": -1.0, "message": "caf\\u00e9 \\ud83d\\ude00"},'
              ' {"videoID": "v2", "viewerCount": ""}, {"name": "no id"}, {"videoID": "v3", "viewerCount": "abc"},'
              ' {"videoID": "v4", "viewerCount": 7}]')),
        ("m2", "live_map", "u", "2026-03-02T10:01:00", None, GUARD + '{"lid": "1", "payload": {"streams": [{"vi'),
        ("m3", "live_map", "u", "2026-03-02T10:02:00", None, _map("[]")),
        ("m4", "live_map", "u", "2026-03-02T10:03:00", None, GUARD + '{"lid": "2", "payload": {"level": 0}}'),
    ])
    rows = {(r.capture_id, r.pos): r for r in L.live_snapshots(caps).collect()}
    assert set(rows) == {("m1", 0), ("m1", 1), ("m1", 2), ("m1", 3), ("m1", 4), ("m2", None)}
    assert rows[("m1", 0)].viewer_count == 12.0 and rows[("m1", 0)].lat == -1.0
    assert rows[("m1", 0)].message == "café 😀"
    assert rows[("m1", 1)].viewer_count is None and rows[("m1", 3)].viewer_count is None
    assert rows[("m1", 4)].viewer_count == 7.0
    assert rows[("m1", 2)].status == "malformed" and rows[("m1", 2)].name == "no id"
    assert rows[("m2", None)].status == "malformed" and rows[("m2", None)].lid is None
    assert rows[("m1", 0)].level == 1 and rows[("m1", 0)].lid == "7"


def test_followups_threshold(spark):
    caps = live_rows(spark, [("m", "live_map", "u", "2026-03-02T10:00:00", None,
                              _map('[{"videoID": "a", "viewerCount": "10"}, {"videoID": "b", "viewerCount": "11.7"},'
                                   ' {"videoID": "c"}]'))])
    reqs = sorted((r.video_id, r.kind, r.viewer_count) for r in L.live_followups(L.live_snapshots(caps)).collect())
    assert reqs == [("a", "video_detail", None), ("a", "video_meta", None),
                    ("b", "video_detail", None), ("b", "video_meta", None), ("b", "viewers", 11),
                    ("c", "video_detail", None), ("c", "video_meta", None)]


def test_viewer_interactions_statuses(spark):
    caps = live_rows(spark, [
        ("a", "viewers", None, "2026-03-02T10:00:00", "v", GUARD + '{"lid": "1", "payload": {"lat_longs": [{"lat": 1, "long": 2}, {"lat": 3}]}}'),
        ("b", "viewers", None, "2026-03-02T10:00:00", "v", "<html>error</html>"),
        ("c", "viewers", None, "2026-03-02T10:00:00", "v", GUARD + '{"lid": '),
        ("d", "viewers", None, "2026-03-02T10:00:00", "v", GUARD + '{"lid": "4", "payload": {}}'),
    ])
    rows = {r.capture_id: r for r in L.viewer_interactions(caps).collect()}
    assert rows["a"].interaction_count == 2 and rows["a"].status == "ok"
    assert rows["b"].status == "unavailable" and rows["b"].lat_longs == [] and rows["b"].interaction_count is None
    assert rows["c"].status == "malformed" and rows["c"].lid is None
    assert rows["d"].lat_longs == [] and rows["d"].interaction_count == 0


def _page(pairs: str) -> str:
    return '<html><body><script>handle({"__bbox":1,' + pairs + ',"__done":0});</script></body></html>'


def test_page_key_values_rule(spark):
    caps = live_rows(spark, [
        ("p", "video_detail", None, "2026-03-02T10:00:00", "v",
         _page('"start":0,"a":"1","b":"x","b":"y"," b":"z","url":"https://h/x","name":"A, B","e":"","end":0')),
    ])
    kv = {r.key: r.value for r in L.page_key_values(caps).collect() if r.key in ("a", "b", " b", "url", "name", "e", " B")}
    assert kv == {"a": "1", "b": "y", " b": "z", "name": "A", "e": ""}


def test_engagement_statuses_and_cuts(spark):
    full = ('"isLiveVOD":false,"video_id":"v","permalink":"\\/u\\/videos\\/v\\/","ownerid":"9",'
            '"ownerName":"Smith, Jo","servertime":1772433696,"islivestreaming":true,"likecount":"12.0",'
            '"commentcount":3,"isPage":"yes"')
    caps = live_rows(spark, [
        ("ok", "video_detail", None, "2026-03-02T10:00:00", "v", _page(full)),
        ("gone", "video_detail", None, "2026-03-02T10:00:00", "v", "This content is no longer available"),
        ("bad", "video_detail", None, "2026-03-02T10:00:00", "v", _page('"video_id":"v","ownerid":"9"')),
    ])
    rows = {r.capture_id: r for r in L.engagement_snapshots(caps).collect()}
    ok = rows["ok"]
    assert ok.status == "ok" and ok.owner_name == "Smith" and ok.video_link == "/u/videos/v/"
    assert ok.is_live_streaming is True and ok.is_live_vod is False and ok.is_page is None
    assert ok.comment_count == 3 and ok.like_count is None and ok.server_time == 1772433696
    assert rows["gone"].status == "unavailable" and rows["gone"].owner_id is None
    assert rows["bad"].status == "malformed" and rows["bad"].videoid is None


def test_post_broadcast_full_urls(spark):
    body = _page('"video_id":"v","hd_src_no_ratelimit":"","sd_src":"https:\\/\\/c.test\\/a.mp4?x=1&y=2",'
                 '"hd_src":null,"likecount":4,"isPage":true')
    caps = live_rows(spark, [("pb", "video_page", "https://w.test/u/videos/v/", "2026-03-02T10:00:00", "v", body)])
    r = L.post_broadcast_snapshots(caps).collect()[0]
    assert r.hd_src_no_ratelimit == "" and r.sd_src == "https://c.test/a.mp4?x=1&y=2"
    assert r.hd_src is None and r.video_url is None and r.like_count == 4 and r.is_page is True
    src = M.best_video_source(L.post_broadcast_snapshots(caps)).collect()[0]
    assert src.source_url == "https://c.test/a.mp4?x=1&y=2" and src.file_name == "v.mp4"


def test_find_json_keys_shadowing_and_order(spark):
    caps = live_rows(spark, [
        ("a", "live_map", None, "2026-03-02T10:00:00", None,
         GUARD + '{"zz": {"name": "late"}, "aa": {"name": "early"}, "lid": 5, "level": null}'),
        ("b", "live_map", None, "2026-03-02T10:00:00", None,
         GUARD + '{"name": {"name": "inner"}, "x": [{"videoID": "1"}, {"videoID": "2"}]}'),
        ("c", "viewers", None, "2026-03-02T10:00:00", None, GUARD + "{broken"),
    ])
    got = {(r.capture_id, r.key): r.value for r in L.find_json_keys(caps).collect()}
    assert got == {("a", "name"): "late", ("a", "lid"): "5", ("a", "level"): None,
                   ("b", "name"): '{"name":"inner"}', ("b", "videoID"): "2"}


def test_video_state_and_due_rules(spark):
    as_of = dt.datetime(2026, 3, 14, 12, 0, tzinfo=dt.timezone.utc)
    now = int(as_of.timestamp())
    det = ('"isLiveVOD":false,"video_id":"{v}","permalink":"\\/p\\/{v}\\/","ownerid":"1","ownerName":"O",'
           '"servertime":1,"location":"L","islivestreaming":{live}')
    caps = live_rows(spark, [
        ("m", "live_map", None, "2026-03-14T08:00:00", None,
         _map('[{"videoID": "pb"}, {"videoID": "eng"}, {"videoID": "live"}, {"videoID": "none"}, {"videoID": "edge"}]')),
        ("p1", "video_page", "https://w.test/pb/", "2026-03-14T09:00:00", "pb", _page('"video_id":"pb"')),
        ("e1", "video_detail", None, "2026-03-14T09:30:00", "eng", _page(det.replace("{v}", "eng").replace("{live}", "false"))),
        ("e2", "video_detail", None, "2026-03-14T09:30:00", "live", _page(det.replace("{v}", "live").replace("{live}", "true"))),
        ("e3", "video_detail", None, "2026-03-14T11:45:00", "edge", _page(det.replace("{v}", "edge").replace("{live}", "false"))),
    ])
    snaps = L.live_snapshot_rows(caps)
    state = {r.video_id: r for r in M.video_state(snaps, L.engagement_rows(caps), L.post_broadcast_rows(caps)).collect()}
    assert state["pb"].check_source == "post_broadcast" and state["pb"].video_link == "https://w.test/pb/"
    assert state["eng"].check_source == "engagement" and state["eng"].video_link == "/p/eng/"
    assert state["live"].check_source == "none" and state["live"].last_check == 0
    assert state["none"].video_link is None
    assert state["edge"].last_check == now - 900
    due = {r.video_id: r for r in M.due_videos(
        M.video_state(snaps, L.engagement_rows(caps), L.post_broadcast_rows(caps)), as_of).collect()}
    assert set(due) == {"pb", "eng", "live", "edge"}
    assert due["eng"].page_url == "https://www.social.example/p/eng/"
    assert due["pb"].page_url == "https://w.test/pb/"


def test_recent_days_window(spark):
    caps = live_rows(spark, [
        ("old", "live_map", None, "2026-03-07T23:59:00", None, "x"),
        ("first", "live_map", None, "2026-03-08T00:00:00", None, "x"),
        ("last", "live_map", None, "2026-03-14T12:00:00", None, "x"),
        ("later", "live_map", None, "2026-03-14T12:00:01", None, "x"),
    ])
    kept = {r.capture_id for r in M.recent_days(caps, ts("2026-03-14T12:00:00")).collect()}
    assert kept == {"first", "last"}
