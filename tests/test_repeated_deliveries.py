"""Captures delivered again with other bodies, repeated runs, and late pages.  All responses are invented."""

from __future__ import annotations

import datetime as dt

import pytest
from capture_builders import live_rows, ts

from capstan.operators import live as L
from capstan.plans import  live
from capstan.sources.tables import TABLE_SCHEMAS
from capstan.streaming import ingest, monitor
from capstan.streaming.replay import read_replay

GUARD = "for (;;);"


def live_map(*videos):
    return GUARD + '{"lid":"1","payload":{"streams":[%s]}}' % ",".join(f'{{"videoID":"{v}"}}' for v in videos)


def first_and_second(spark):
    """One map with a stream, then two; one with two streams, then one; one without, then with."""
    first = live_rows(spark, [("n/1/a", "live_map", None, "2026-03-02T00:00:00", None, live_map("a")),
                              ("n/1/b", "live_map", None, "2026-03-02T00:00:00", None, live_map("a", "b")),
                              ("n/1/c", "live_map", None, "2026-03-02T00:00:00", None, live_map())])
    second = live_rows(spark, [("n/1/a", "live_map", None, "2026-03-02T01:00:00", None, live_map("x", "y")),
                               ("n/1/b", "live_map", None, "2026-03-02T01:00:00", None, live_map("x")),
                               ("n/1/c", "live_map", None, "2026-03-02T01:00:00", None, live_map("x")),
                               ("n/2/d", "live_map", None, "2026-03-03T01:00:00", None, live_map("d"))])
    return first, second


def sightings(rows):
    return sorted((r.capture_id, r.pos, r.video_id) for r in rows.collect())


def test_runs_append_a_capture_once_whatever_its_later_bodies(spark, tmp_path):
    first, second = first_and_second(spark)
    first.write.parquet(f"{tmp_path}/one/live_captures.parquet")
    second.write.parquet(f"{tmp_path}/two/live_captures.parquet")
    for folder in ("one", "two", "two", "one"):
        got = live.live_snapshots(spark, f"{tmp_path}/{folder}", f"{tmp_path}/out")
    assert sightings(got) == sightings(L.live_snapshots(first.unionByName(second)))


def test_a_batch_is_read_before_its_appends_start_and_its_maps_are_typed_once(spark, tmp_path, monkeypatch):
    odd = [("n/1/a", "live_map", None, "2026-03-02T00:00:00", None, live_map("a", "b")),
           ("n/1/a", "live_map", None, "2026-03-02T01:00:00", None, live_map("x")), (None, "live_map", None, "2026-03-02T00:00:00", None, live_map("a")),
           ("n/1/c", "live_map", None, "2026-03-02T00:00:00", None, live_map()), ("n/1/d", "live_map", None, "2026-03-02T00:00:00", None, "{"),
           ("n/1/a", "video_page", None, "2026-03-02T00:00:00", None, None)]
    stored = lambda: len(spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before, held, append = stored(), [], ingest.append_new
    monkeypatch.setattr(ingest, "append_new", lambda *args: (held.append(stored() > before), append(*args)))
    monkeypatch.setattr(L, "live_snapshots", None)  # the ledger has no use for a second projection
    ingest.ingest_batch(live_rows(spark, odd), str(tmp_path))
    assert held == [True] * len(ingest.PROJECTIONS)
    got = {(r.capture_id, r.kind): (r.status, r.rows_emitted) for r in spark.read.parquet(f"{tmp_path}/ledger").collect()}
    assert got == {("n/1/a", "live_map"): ("ok", 2), (None, "live_map"): ("ok", 0), ("n/1/c", "live_map"): ("ok", 0),
                   ("n/1/d", "live_map"): ("malformed", 1), ("n/1/a", "video_page"): ("ok", 1)}


@pytest.mark.parametrize("restart", [False, True])
def test_ingested_tables_equal_the_batch(spark, tmp_path, restart):
    first, second = first_and_second(spark)

    def run():
        stream = read_replay(spark, f"{tmp_path}/source", TABLE_SCHEMAS["live_captures"])
        ingest.start_ingest(stream, f"{tmp_path}/tables", f"{tmp_path}/checkpoint").awaitTermination()

    first.coalesce(1).write.parquet(f"{tmp_path}/source")
    if restart:
        run()
    second.coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
    run()
    expected = sightings(L.live_snapshots(first.unionByName(second)))
    assert sightings(spark.read.parquet(f"{tmp_path}/tables/live_snapshots")) == expected
    # A batch that was stopped before its ledger was written adds nothing when repeated.
    ingest.ingest_batch(live_rows(spark, [("n/3/e", "live_map", None, "2026-03-04T00:00:00", None, live_map("e"))]), f"{tmp_path}/tables")
    ledger = spark.read.parquet(f"{tmp_path}/tables/ledger")
    assert {(r.capture_id, r.rows_emitted) for r in ledger.collect()} == {
        ("n/1/a", 1), ("n/1/b", 2), ("n/1/c", 0), ("n/2/d", 1), ("n/3/e", 1)}


def test_repeated_due_run_equals_a_new_folder(spark, tmp_path):
    page = '<script>handle({"__bbox":1,"video_id":"a","__done":0});</script>'
    sighted = [("m", "live_map", None, "2026-03-12T00:00:00", None, live_map("a", "b")),
               ("p1", "video_page", "https://w.test/a/", "2026-03-12T01:00:00", "a", page),
               ("p2", "video_page", "https://w.test/b/", "2026-03-12T01:00:00", "b", page)]
    late = [("p3", "video_page", "https://w.test/a/", "2026-03-12T03:00:00", "a", page),
            ("p4", "video_page", "https://w.test/b/", "2026-03-12T11:59:00", "b", page)]
    as_of = dt.datetime(2026, 3, 12, 12, tzinfo=dt.timezone.utc)
    data = f"{tmp_path}/live_captures.parquet"
    live_rows(spark, sighted).write.parquet(data)
    assert live.due_videos(spark, str(tmp_path), as_of, f"{tmp_path}/due").count() == 2
    live_rows(spark, late).write.mode("append").parquet(data)
    again = live.due_videos(spark, str(tmp_path), as_of, f"{tmp_path}/due")
    assert [(r.video_id, r.last_check) for r in again.collect()] == [("a", int(ts("2026-03-12T03:00:00").timestamp()))]


def test_due_stream_emits_in_the_next_trigger_and_counts_late_pages(spark, tmp_path):
    page = '<script>handle({"__bbox":1,"video_id":"a","__done":0});</script>'
    source = f"{tmp_path}/source"

    def deliver(*rows):
        live_rows(spark, list(rows)).coalesce(1).write.mode("append").parquet(source)
        stream = read_replay(spark, source, TABLE_SCHEMAS["live_captures"])
        monitor.due_stream(stream).writeStream.format("parquet").option("path", f"{tmp_path}/out").option(
            "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination()
        found = spark.read.schema(monitor.OUTPUT_SCHEMA).parquet(f"{tmp_path}/out").collect()
        return sorted(dt.datetime.fromtimestamp(r.last_check, dt.timezone.utc).strftime("%d %H:%M") for r in found)

    empty = lambda name, at: (name, "live_map", None, at, None, live_map())
    assert deliver(("m1", "live_map", None, "2026-03-02T00:00:00", None, live_map("a")),
                   ("p1", "video_page", "https://w.test/a/", "2026-03-02T00:05:00", "a", page)) == []
    assert deliver(empty("m2", "2026-03-02T00:19:59")) == []
    assert deliver(empty("m3", "2026-03-02T00:20:00")) == ["02 00:05"]
    assert deliver(empty("m4", "2026-03-07T12:00:00")) == ["02 00:05"]
    # Five days late, the page still changes the state.
    assert deliver(("p2", "video_page", "https://w.test/a/", "2026-03-02T00:30:00", "a", page)) == ["02 00:05", "02 00:30"]


def test_due_stream_keeps_many_videos_in_few_states(spark, tmp_path):
    names = [f"v{n}" for n in range(200)]
    page = '<script>handle({"__bbox":1,"video_id":"%s","__done":0});</script>'
    rows = [("m1", "live_map", None, "2026-03-02T00:00:00", None, live_map(*names)),
            *[(f"p{v}", "video_page", f"https://w.test/{v}/", "2026-03-02T00:05:00", v, page % v) for v in names],
            ("m2", "live_map", None, "2026-03-02T01:00:00", None, live_map())]
    live_rows(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/source")
    stream = read_replay(spark, f"{tmp_path}/source", TABLE_SCHEMAS["live_captures"])
    query = monitor.due_stream(stream).writeStream.format("parquet").option("path", f"{tmp_path}/out").option(
        "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    states = [p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators]
    assert 0 < max(states) <= monitor.DAY_PARTS
    found = spark.read.schema(monitor.OUTPUT_SCHEMA).parquet(f"{tmp_path}/out").collect()
    assert sorted((r.video_id, r.page_url) for r in found) == sorted((v, f"https://w.test/{v}/") for v in names)
