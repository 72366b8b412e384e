"""Archive compaction, old CSV import, media, keyed appends and stream restarts."""

from __future__ import annotations

from capture_builders import live_rows, ts
from capstan.operators import live as L
from capstan.sources.sinks import append_new
from capstan.streaming import ingest


def test_append_new_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "2026-03-01"), ("b", 2, "2026-03-02")], "k string, v int, d string")
    path = str(tmp_path / "t")
    append_new(df, path, ["k"], ["d"])
    append_new(df, path, ["k"], ["d"])
    more = spark.createDataFrame([("b", 2, "2026-03-02"), ("c", 3, "2026-03-02")], "k string, v int, d string")
    append_new(more, path, ["k"], ["d"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == ["a", "b", "c"]


def test_ingest_stream_restart_adds_nothing(spark, tmp_path):
    guard = "for (;;);"
    caps = live_rows(spark, [
        ("m1", "live_map", None, "2026-03-02T00:00:00", None, guard + '{"lid":"1","payload":{"streams":[{"videoID":"a"},{"videoID":"b"}]}}'),
        ("m1", "live_map", None, "2026-03-02T00:00:00", None, guard + '{"lid":"1","payload":{"streams":[{"videoID":"a"},{"videoID":"b"}]}}'),
        ("v1", "viewers", None, "2026-03-03T00:00:00", "a", "<html>gone</html>"),
        # Captured before everything else, delivered only with the later file.
        ("late", "viewers", None, "2026-02-27T00:00:00", "a", "<html>gone</html>"),
    ])
    work = str(tmp_path / "ingest")
    caps.filter("capture_date = '2026-03-02'").write.parquet(f"{work}/source")
    from capstan.sources.tables import TABLE_SCHEMAS
    from capstan.streaming.replay import read_replay

    def run():
        stream = read_replay(spark, f"{work}/source", TABLE_SCHEMAS["live_captures"])
        ingest.start_ingest(stream, f"{work}/tables", f"{work}/checkpoint").awaitTermination()

    run()
    # A later file repeats a stored capture and adds a new one.
    caps.write.mode("append").parquet(f"{work}/source")
    run()
    run()
    snaps = spark.read.parquet(f"{work}/tables/live_snapshots")
    assert snaps.count() == 2
    ledger = {r.capture_id: (r.status, r.rows_emitted) for r in spark.read.parquet(f"{work}/tables/ledger").collect()}
    assert ledger == {"m1": ("ok", 2), "v1": ("unavailable", 1), "late": ("unavailable", 1)}
    batch = L.live_snapshots(caps)
    assert sorted(map(tuple, batch.select("capture_id", "pos").collect())) == \
        sorted(map(tuple, snaps.select("capture_id", "pos").collect()))


def test_due_stream_emits_when_the_clock_passes(spark, tmp_path):
    from capstan.sources.tables import TABLE_SCHEMAS
    from capstan.streaming import monitor
    from capstan.streaming.replay import read_replay, write_replay

    guard = "for (;;);"
    page = ('<script>handle({"__bbox":1,"video_id":"a","__done":0});</script>')
    caps = live_rows(spark, [
        ("m1", "live_map", None, "2026-03-02T00:00:00", None, guard + '{"lid":"1","payload":{"streams":[{"videoID":"a"}]}}'),
        ("p1", "video_page", "https://w.test/a/", "2026-03-02T01:00:00", "a", page),
        # A later day moves the clock past the due time.
        ("m2", "live_map", None, "2026-03-07T12:00:00", None, guard + '{"lid":"2","payload":{"streams":[]}}'),
    ])
    work = str(tmp_path / "due")
    write_replay(caps, f"{work}/source")
    stream = read_replay(spark, f"{work}/source", TABLE_SCHEMAS["live_captures"])
    query = monitor.due_stream(stream).writeStream.format("parquet").option("path", f"{work}/out").option(
        "checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = spark.read.schema(monitor.OUTPUT_SCHEMA).parquet(f"{work}/out").collect()
    assert [(r.video_id, r.check_source, r.page_url) for r in rows] == [("a", "post_broadcast", "https://w.test/a/")]
    assert rows[0].last_check == int(ts("2026-03-02T01:00:00").timestamp())


def test_append_new_matches_null_keys_and_other_days(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "k string, pos int, d string"
    append_new(spark.createDataFrame([("a", None, "2026-03-01"), ("b", 1, "2026-03-01")], schema), path, ["k", "pos"], ["d"])
    append_new(spark.createDataFrame([("a", None, "2026-03-01"), ("b", 1, "2026-03-02"), ("b", 2, "2026-03-02")], schema),
               path, ["k", "pos"], ["d"])
    assert sorted((r.k, r.pos or 0) for r in spark.read.parquet(path).collect()) == [("a", 0), ("b", 1), ("b", 2)]


def test_long_quoted_value_and_huge_viewer_count(spark):
    from capstan.functions.pages import quoted_value

    page = spark.createDataFrame([('{"hd_src":"' + "u" * 1_000_000 + '\\/v","b":1}',)], "body string")
    assert page.select(quoted_value("body", "hd_src").alias("v")).first().v == "u" * 1_000_000 + "/v"
    snapshots = spark.createDataFrame([("c", 0, "a", "ok", 1e30), ("c", 1, "b", "ok", 20.0)],
                                      "capture_id string, pos int, video_id string, status string, viewer_count double")
    got = {(r.video_id, r.viewer_count) for r in L.live_followups(snapshots).filter("kind = 'viewers'").collect()}
    assert got == {("a", None), ("b", 20)}
