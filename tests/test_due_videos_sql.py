"""The due-list run against an independent DuckDB formulation of the due rule."""

from __future__ import annotations

import datetime as dt

from pathlib import Path

import duckdb
import pytest

from capstan.plans import live
from capstan.sources.sinks import read_runs

SQL = Path(live.__file__).with_name("sql") / "due_videos.sql"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_due_videos_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW live_captures AS SELECT * FROM '{folder}/live_captures.parquet'")
    expected = sorted(tuple(str(v) for v in r) for r in con.execute(SQL.read_text()).fetchall())
    got = sorted(tuple(str(v) for v in r) for r in live.due_videos(spark, folder).collect())
    assert got == expected
    assert len(got) > 0


def test_due_run_writes_requests_once(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out = str(tmp_path / "due")
    due = live.due_videos(spark, folder, out_dir=out).count()
    requests = read_runs(spark, f"{out}/requests")
    assert due > 0
    n_requests = requests.count()
    assert n_requests == requests.select("url").distinct().count() <= due
    assert {r.kind for r in requests.select("kind").distinct().collect()} == {"video_page"}
    live.due_videos(spark, folder, out_dir=out)
    assert read_runs(spark, f"{out}/due").count() == due
    assert read_runs(spark, f"{out}/requests").count() == n_requests
    # A later run into the same folder returns what it would in a new one.
    later = live.AS_OF + dt.timedelta(hours=6)
    again = live.due_videos(spark, folder, as_of=later, out_dir=out)
    fresh = live.due_videos(spark, folder, as_of=later, out_dir=str(tmp_path / "fresh"))
    assert sorted(map(str, again.collect())) == sorted(map(str, fresh.collect()))


def test_state_reads_no_post_broadcast_bodies(spark, data_root):
    from capstan.operators import live as L
    from capstan.sources.tables import read_table

    checks = L.post_broadcast_checks(read_table(spark, f"{data_root}/sf0.001", "live_captures"))
    plan = checks._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "body" not in plan
    full = L.post_broadcast_snapshots(read_table(spark, f"{data_root}/sf0.001", "live_captures"))
    assert sorted(map(tuple, checks.collect())) == sorted(map(tuple, full.select(*checks.columns).collect()))
