"""Runs that emit work lists write them, and reruns add nothing."""

from __future__ import annotations

from capstan.plans import listings, profiles


def test_listing_links_emit_pending_requests(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    out = str(tmp_path / "links")
    links = listings.listing_links(spark, folder, out_dir=out)
    requests = spark.read.parquet(f"{out}/requests")
    captured = {r.url for r in spark.read.parquet(f"{folder}/listing_captures.parquet").select("url").collect()}
    urls = [r.url for r in requests.collect()]
    assert len(urls) == len(set(urls)) > 0
    assert not set(urls) & captured
    assert set(urls) <= {r.link for r in links.collect()}


def test_untracked_posts_emit_requests_once(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    out = str(tmp_path / "tracked")
    n = profiles.untracked_video_posts(spark, folder, out_dir=out).count()
    profiles.untracked_video_posts(spark, folder, out_dir=out)
    requests = spark.read.parquet(f"{out}/requests")
    assert requests.count() == n > 0
    assert {r.kind for r in requests.select("kind").distinct().collect()} == {"tracked_post"}


def test_visited_store_rerun_adds_nothing(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    store = str(tmp_path / "visited")
    first = profiles.visited_store_update(spark, folder, store_dir=store)
    assert spark.read.parquet(store).select("user_id").distinct().count() == first.count()
    rows = spark.read.parquet(store).count()
    again = profiles.visited_store_update(spark, folder, store_dir=store)
    assert again.filter("is_new").count() == 0
    assert spark.read.parquet(store).count() == rows
