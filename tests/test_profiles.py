"""Profile and post jobs on small invented captures."""

from __future__ import annotations

import json

import pytest
from capture_builders import ts

from capstan.operators import profiles as P

SCHEMA = ("capture_id string, kind string, captured_at timestamp, seed string, user_id string, "
          "username string, code string, page_no int, tracker string, body string")


def caps(spark, rows):
    full = []
    for r in rows:
        d = {"seed": None, "user_id": None, "username": None, "code": None, "page_no": None, "tracker": None}
        d.update(r)
        full.append((d["capture_id"], d["kind"], ts(d["at"]), d["seed"], d["user_id"], d["username"],
                     d["code"], d["page_no"], d["tracker"], d["body"]))
    return spark.createDataFrame(full, SCHEMA)


def search(users):
    return json.dumps({"users": [{"user": u} for u in users]})


def profile(uid, count, codes, cursor=None, more=False):
    return json.dumps({"user": {"id": uid, "username": "u" + uid, "media": {
        "count": count, "page_info": {"end_cursor": cursor, "has_next_page": more},
        "nodes": [{"code": c} for c in codes]}}})


def page(count, codes, cursor=None, more=False):
    return json.dumps({"media": {"count": count, "page_info": {"end_cursor": cursor, "has_next_page": more},
                                 "nodes": [{"code": c} for c in codes]}})


def test_seed_keys_strip_and_exact(spark):
    lines = spark.createDataFrame(
        [(1, "  tumon\t"), (2, ""), (3, "   "), (4, "Tumon"), (5, "tumon\r\n"), (6, "köln")],
        "line_no int, line string")
    got = sorted(tuple(r) for r in P.seed_keys(lines).collect())
    assert got == [("Tumon", 4, 1), ("köln", 6, 1), ("tumon", 1, 2)]


def test_search_hits_newest_capture_and_ranks(spark):
    c = caps(spark, [
        {"capture_id": "s/a", "kind": "user_search", "at": "2026-03-01T00:00:00", "seed": "a",
         "body": search([{"pk": "1", "username": "x", "is_private": False}])},
        {"capture_id": "s/a", "kind": "user_search", "at": "2026-03-02T00:00:00", "seed": "a",
         "body": search([{"pk": "2", "username": "y", "is_private": True}, {"username": "no pk"},
                         {"pk": 3, "username": "z"}])},
        {"capture_id": "s/b", "kind": "user_search", "at": "2026-03-02T00:00:00", "seed": "b", "body": '{"users": ['},
    ])
    hits = sorted((r.seed, r.rank, r.user_id, r.is_private) for r in P.search_hits(c).collect())
    assert hits == [("a", 1, "2", True), ("a", 3, "3", None)]
    assert P.public_users(P.search_hits(c)).count() == 0


def test_unvisited_users_order_and_skip(spark):
    hits = spark.createDataFrame(
        [("b", 1, "u1", "n1", False), ("a", 2, "u1", "n1", False), ("a", 1, "u2", "n2", False),
         ("zz", 1, "u3", "n3", False), ("a", 3, "u4", "n4", False)],
        "seed string, rank int, user_id string, username string, is_private boolean")
    visited = spark.createDataFrame([("u2", ts("2026-01-01T00:00:00"))], "user_id string, added_at timestamp")
    seeds = spark.createDataFrame([("b", 1, 1), ("a", 2, 1)], "seed string, first_line int, lines long")
    got = sorted(tuple(r) for r in P.unvisited_users(P.public_users(hits), visited, seeds).collect())
    assert got == [("u1", "b", 1, "n1"), ("u3", "zz", 1, "n3"), ("u4", "a", 3, "n4")]


@pytest.mark.parametrize("count,spec,budget,extra", [
    (500, 100, 100, 9), (30, 100, 30, 3), (0, 100, 0, 0), (25, 0, 25, 3),
    (500, "10%", 50, 5), (50, "10%", 12, 1), (5, "10%", 5, 1), (40, "default", None, 0),
])
def test_post_budgets(spark, count, spec, budget, extra):
    c = caps(spark, [{"capture_id": "p", "kind": "profile", "at": "2026-03-01T00:00:00", "user_id": "1",
                      "body": profile("1", count, [])}])
    r = P.post_budgets(P.profile_pages(c), spec, 12).collect()[0]
    assert (r.budget, r.extra_pages) == (budget, extra)


def test_assemble_timelines_stops_at_gap_budget_and_promise(spark):
    rows = [
        {"capture_id": "p0", "kind": "profile", "at": "2026-03-01T00:00:00", "user_id": "1",
         "body": profile("1", 36, ["a", "b"], "c1", True)},
        {"capture_id": "p1", "kind": "timeline_page", "at": "2026-03-01T00:01:00", "user_id": "1", "page_no": 1,
         "body": page(36, ["c", "a"], "c2", False)},
        {"capture_id": "p2", "kind": "timeline_page", "at": "2026-03-01T00:02:00", "user_id": "1", "page_no": 2,
         "body": page(36, ["d"], None, False)},
        # user 2: page 1 missing, so page 2 is not kept
        {"capture_id": "q0", "kind": "profile", "at": "2026-03-01T00:00:00", "user_id": "2",
         "body": profile("2", 100, ["x"], "c", True)},
        {"capture_id": "q2", "kind": "timeline_page", "at": "2026-03-01T00:02:00", "user_id": "2", "page_no": 2,
         "body": page(100, ["y"], None, False)},
    ]
    pages = P.profile_pages(caps(spark, rows))
    got = sorted(tuple(r) for r in P.assemble_timelines(pages, P.post_budgets(pages, 100, 12)).collect())
    assert got == [("1", 0, 0, "a"), ("1", 1, 0, "b"), ("1", 2, 1, "c"), ("1", 3, 1, "a"), ("2", 0, 0, "x")]


def test_post_media_names(spark):
    docs = spark.createDataFrame([
        ("c1", ts("2026-03-01T00:00:00"), "post", "v", "1", None, True, "https://h.test/a.mp4?k=1", "https://h.test/a.jpg?k=2", "ok"),
        ("c2", ts("2026-03-01T00:00:00"), "post", "i", "1", None, False, None, "https://h.test/a.jpg?k=1", "ok"),
        ("c3", ts("2026-03-01T00:00:00"), "post", "n", "1", None, True, None, "https://h.test/b.jpg", "ok"),
    ], "capture_id string, captured_at timestamp, kind string, code string, user_id string, tracker string, "
       "is_video boolean, video_url string, display_src string, status string")
    got = {r.code: r.file_name for r in P.post_media(docs).collect()}
    assert got == {"v": "a.mp4?k=1", "i": "a.jpg", "n": None}


def test_visited_store_update_idempotent(spark):
    visited = spark.createDataFrame([("1", ts("2026-01-01T00:00:00")), ("1", ts("2025-12-01T00:00:00"))],
                                    "user_id string, added_at timestamp")
    c = caps(spark, [{"capture_id": "p", "kind": "profile", "at": "2026-03-01T00:00:00", "body": profile("2", 1, [])},
                     {"capture_id": "q", "kind": "profile", "at": "2026-03-02T00:00:00", "body": profile("1", 1, [])}])
    merged = P.visited_store_update(visited, P.collected_profiles(c))
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [("1", ts("2025-12-01T00:00:00").replace(tzinfo=None), False),
                   ("2", ts("2026-03-01T00:00:00").replace(tzinfo=None), True)]
    again = P.visited_store_update(merged.select("user_id", "added_at"), P.collected_profiles(c))
    assert again.filter("is_new").count() == 0
