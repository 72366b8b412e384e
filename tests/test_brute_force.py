"""Queries without a SQL formulation, checked against plain Python versions
run over the small tables, or against exact answers for the estimates."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter
from capstan.operators import live as L
from capstan.operators import quality as Q
from capstan.sources.tables import read_table
from capstan.streaming import first_seen, ingest

KEYS = ["lid", "level", "videoID", "name"]


def _first_deliveries(rows):
    """First delivery (earliest ingested_at) of every capture_id."""
    best = {}
    for r in rows:
        if r.capture_id not in best or r.ingested_at < best[r.capture_id].ingested_at:
            best[r.capture_id] = r
    return best.values()


def _search(node, key):
    """Returns (found, value)."""
    if isinstance(node, dict):
        if key in node:
            return True, node[key]
        children = [node[k] for k in sorted(node)]
    elif isinstance(node, list):
        children = node
    else:
        return False, None
    result = (False, None)
    for child in children:
        found = _search(child, key)
        if found[0]:
            result = found
    return result


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def test_find_json_keys_matches_python_search(spark, data_root):
    captures = read_table(spark, f"{data_root}/sf0.01", "live_captures").filter(
        "kind in ('live_map', 'viewers')")
    expected = Counter()
    for r in _first_deliveries(captures.select("capture_id", "ingested_at", "body").collect()):
        try:
            doc = json.loads(r.body[9:])
        except ValueError:
            continue
        for key in KEYS:
            found, value = _search(doc, key)
            if found and not isinstance(value, (dict, list)):
                expected[(r.capture_id, key, _text(value))] += 1
    got = Counter((r.capture_id, r.key, r.value) for r in L.find_json_keys(captures, KEYS).collect())
    assert got == expected
    assert len(got) > 1000


def _records(text):
    return [rec for rec in csv.reader(io.StringIO(text, newline="")) if rec]


def test_approximate_distinct_videos_within_tolerance(spark, data_root):
    snaps = L.live_snapshots(read_table(spark, f"{data_root}/sf0.1", "live_captures"))
    exact = {r.capture_date: r.n for r in snaps.filter("status = 'ok' and video_id != ''")
             .selectExpr("capture_date", "video_id").distinct().groupBy("capture_date").count()
             .withColumnRenamed("count", "n").collect()}
    for r in Q.daily_distinct_videos_approx(snaps).collect():
        assert abs(r.distinct_videos - exact[r.capture_date]) <= 0.1 * exact[r.capture_date]


def test_approximate_quantiles_within_rank_tolerance(spark, data_root):
    snaps = L.live_snapshots(read_table(spark, f"{data_root}/sf0.1", "live_captures"))
    values = {}
    for r in snaps.filter("status = 'ok' and viewer_count is not null and level is not null").select(
            "level", "viewer_count").collect():
        values.setdefault(r.level, []).append(r.viewer_count)
    for r in Q.viewer_count_quantiles_approx(snaps).collect():
        xs = sorted(values[r.level])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r.level, q, v)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_ingest_stream_tables_equal_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    work = str(tmp_path / "ingest")
    ledger = ingest.capture_stream_ingest(spark, folder, work=work)
    captures = read_table(spark, folder, "live_captures")
    for kind, (table, project, keys) in ingest.PROJECTIONS.items():
        batch = project(captures)
        streamed = spark.read.parquet(f"{work}/tables/{table}").select(*batch.columns)
        assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr), kind
    assert ledger.count() == captures.select("capture_id").distinct().count()
    # A restart from the checkpoint adds nothing.
    again = ingest.capture_stream_ingest(spark, folder, work=work)
    assert again.count() == ledger.count()


def test_first_seen_stream_entities_and_restart(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    work = str(tmp_path / "first_seen")
    out = first_seen.first_seen_stream(spark, folder, work=work)
    keys = Counter((r.entity_kind, r.entity_key) for r in out.collect())
    assert all(c == 1 for c in keys.values())
    expected = {(r.entity_kind, r.entity_key) for r in first_seen.entity_keys(
        read_table(spark, folder, "profile_captures")).collect()}
    assert set(keys) == expected
    again = first_seen.first_seen_stream(spark, folder, work=work)
    assert again.count() == len(keys)


def test_due_stream_emits_batch_state_due_at_newest_capture(spark, data_root, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from capstan.operators import monitoring as M
    from capstan.streaming import monitor

    folder = f"{data_root}/sf0.001"
    work = str(tmp_path / "due")
    emitted = monitor.due_videos_stream(spark, folder, work=work)
    got = {(r.capture_date, r.video_id): (r.last_check, r.check_source, r.page_url) for r in emitted.collect()}
    assert len(got) == emitted.count()
    # A restart from the checkpoint emits nothing again.
    assert monitor.due_videos_stream(spark, folder, work=work).count() == len(got)

    captures = read_table(spark, folder, "live_captures")
    newest = captures.agg(F.max("captured_at")).collect()[0][0]
    clock = int(newest.replace(tzinfo=dt.timezone.utc).timestamp())
    state = M.video_state(
        L.live_snapshots(captures).filter("status = 'ok' and video_id != ''"),
        L.engagement_snapshots(captures), L.post_broadcast_snapshots(captures))
    host = "https://www.social.example"
    expected = {
        (r.capture_date, r.video_id): (r.last_check, r.check_source,
                                       r.video_link if "https:" in r.video_link else host + r.video_link)
        for r in state.collect() if r.video_link is not None and clock >= r.last_check + 900
    }
    assert got == expected and len(got) > 0
