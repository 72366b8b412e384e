"""Property tests: the page rule against a plain-Python version on random
texts, and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

from capture_builders import live_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from capstan.operators import live as L
from capstan.operators import monitoring as M
from capstan.sources.tables import read_table

# Characters that matter to the page rule, plus ordinary ones.
ALPHABET = 'ab :,"\\{}é😀'


def python_pairs(body: str) -> dict[str, str]:
    cleaned = "".join(ch for ch in body if ch not in '"\\{}')
    pairs: dict[str, str] = {}
    for token in cleaned.split(","):
        if token.count(":") == 1:
            key, value = token.split(":")
            pairs[key] = value
    return pairs


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=6))
def test_page_rule_matches_python(spark, bodies):
    caps = live_rows(spark, [(f"c{i}", "video_detail", None, "2026-03-02T00:00:00", "v", b)
                             for i, b in enumerate(bodies)])
    got: dict[str, dict[str, str]] = {}
    for r in L.page_key_values(caps).collect():
        got.setdefault(r.capture_id, {})[r.key] = r.value
    expected = {f"c{i}": python_pairs(b) for i, b in enumerate(bodies)}
    assert got == {k: v for k, v in expected.items() if v}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_due_state_does_not_depend_on_partitioning(spark, data_root):
    captures = read_table(spark, f"{data_root}/sf0.01", "live_captures")
    as_of = dt.datetime(2026, 3, 14, 12, tzinfo=dt.timezone.utc)

    def due(c):
        recent = M.recent_days(c, as_of)
        state = M.video_state(
            L.live_snapshots(recent).filter("status = 'ok' and video_id != ''"),
            L.engagement_snapshots(recent), L.post_broadcast_snapshots(recent))
        return M.due_videos(state, as_of)

    one = _rows(due(captures.coalesce(1)))
    many = _rows(due(captures.repartition(7, "body")))
    assert one == many and len(one) > 0


URL_PART = st.text(alphabet="ab=&?#/", max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(URL_PART, min_size=1, max_size=8))
def test_pending_requests_idempotent(spark, tails):
    from pyspark.sql import functions as F

    from capstan.operators.listings import normalize_url, pending_requests

    queue = spark.createDataFrame(
        [("r", "k", "https://h.test/p" + t, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), {}) for t in tails],
        "run_id string, kind string, url string, queued_at timestamp, context map<string,string>")
    once = pending_requests(queue)
    twice = pending_requests(once.select("run_id", "kind", "url", "queued_at", F.create_map().alias("context")))
    assert sorted(r.url for r in once.collect()) == sorted(r.url for r in twice.collect())
    urls = queue.select(normalize_url(F.col("url")).alias("u"))
    assert urls.filter(normalize_url(F.col("u")) != F.col("u")).count() == 0
