"""Work-list helpers on small invented rows."""

from __future__ import annotations

from capture_builders import ts

from capstan.operators.requests import latest_documents, to_requests


def test_to_requests_formats_and_keeps_keys(spark):
    parents = spark.createDataFrame([("3000", "a b", 2), ("3001", None, 1)], "user_id string, cursor string, page_no int")
    reqs = to_requests(parents, "timeline_page", "https://p.test/{user_id}/?after={cursor}&n={page_no}",
                       ["user_id", "page_no"], run_id="r1").collect()
    assert len(reqs) == 1
    assert reqs[0].url == "https://p.test/3000/?after=a+b&n=2"
    assert reqs[0].context == {"user_id": "3000", "page_no": "2", "run_id": "r1"}


def test_latest_documents_newest_per_key(spark):
    df = spark.createDataFrame([
        ("k", "c1", ts("2026-03-01T00:00:00"), "old"), ("k", "c2", ts("2026-03-02T00:00:00"), "new"),
        ("k", "c0", ts("2026-03-02T00:00:00"), "tie-smaller-id"), ("j", "c3", ts("2026-03-01T00:00:00"), "only"),
    ], "key string, capture_id string, captured_at timestamp, doc string")
    got = {r.key: r.doc for r in latest_documents(df, ["key"]).collect()}
    assert got == {"k": "new", "j": "only"}
