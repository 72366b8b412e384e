"""Profile runs over ``profile_captures``, ``seed_lines`` and ``visited_users``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capstan import session as S
from capstan.operators import live as L
from capstan.operators import profiles as P
from capstan.operators import requests as R
from capstan.operators import topics
from capstan.sources.sinks import append_new, read_if_exists, read_table_at
from capstan.sources.tables import read_table

BUDGET_SPEC = 100
PAGE_CHUNK = 12
# Request templates of the profile collector; {columns} are filled per row.
TIMELINE_PAGE_URL = "https://photo.example/graphql/query/?id={user_id}&first=12&after={cursor}"
POST_URL = "https://photo.example/p/{code}/?__a=1"
TRACKED_POST_URL = "https://photo.example/p/{code}/?__a=1&track=1"


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_captures")


def _seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.seed_keys(read_table(spark, data_dir, "seed_lines"))


def _unvisited(spark: SparkSession, data_dir: str, captures: DataFrame) -> DataFrame:
    return P.unvisited_users(
        P.public_users(P.search_hits(captures)), read_table(spark, data_dir, "visited_users"),
        _seeds(spark, data_dir),
    )


def seed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _seeds(spark, data_dir)


def search_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search hits, written as a table."""
    path = out_dir or S.work_dir(spark, "search_hits")
    hits = P.search_hits(_captures(spark, data_dir))
    hits.write.mode("overwrite").parquet(path)
    return read_table_at(spark, path, hits.columns)


def public_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.public_users(P.search_hits(_captures(spark, data_dir)))


def unvisited_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _unvisited(spark, data_dir, _captures(spark, data_dir))


def visited_store_update(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge collected accounts into the visited store.

    The store starts as a copy of ``visited_users`` in ``store_dir`` (by
    default a new work folder) when it does not exist yet.  The merge is
    computed against the store, and only the new ids are appended, so a rerun
    adds nothing.  Returns the merge as computed.
    """
    store = store_dir or S.work_dir(spark, "visited_store")
    if read_if_exists(spark, store) is None:
        read_table(spark, data_dir, "visited_users").write.mode("overwrite").parquet(store)
    merged = P.visited_store_update(spark.read.parquet(store), P.collected_profiles(_captures(spark, data_dir)))
    # The merge is written before the store grows, so the rows returned are
    # the ones computed against the store as it was.
    snapshot = S.work_dir(spark, "visited_merge")
    merged.write.parquet(snapshot)
    merged = spark.read.parquet(snapshot)
    append_new(merged.filter("is_new").select("user_id", "added_at"), store, ["user_id"])
    return merged


def profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_pages(_captures(spark, data_dir))


def post_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.post_budgets(P.profile_pages(_captures(spark, data_dir)), BUDGET_SPEC, PAGE_CHUNK)


def assemble_timelines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assembled timelines, written as a table."""
    path = out_dir or S.work_dir(spark, "timelines")
    pages = P.profile_pages(_captures(spark, data_dir))
    timelines = P.assemble_timelines(pages, P.post_budgets(pages, BUDGET_SPEC, PAGE_CHUNK))
    timelines.write.mode("overwrite").parquet(path)
    return read_table_at(spark, path, timelines.columns)


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_profiles(_captures(spark, data_dir))


def post_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.post_documents(_captures(spark, data_dir))


def post_media(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.post_media(P.post_documents(_captures(spark, data_dir)))


def post_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _captures(spark, data_dir)
    docs = P.post_documents(c)
    return P.post_catalog(P.search_hits(c), P.profile_pages(c), docs, P.post_media(docs),
                          read_table(spark, data_dir, "media_files"))


def untracked_video_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Video posts still to capture again, written with their tracked-post
    request work list."""
    root = out_dir or S.work_dir(spark, "tracked_posts")
    c = _captures(spark, data_dir)
    untracked = P.untracked_video_posts(P.post_media(P.post_documents(c)), P.profile_pages(c), c)
    untracked.write.mode("overwrite").parquet(f"{root}/codes")
    written = spark.read.parquet(f"{root}/codes")
    append_new(R.to_requests(written, P.TRACKED_POST, TRACKED_POST_URL, ["code", "user_id"]),
               f"{root}/requests", ["url"])
    return written.select("code", "user_id")


def child_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _captures(spark, data_dir)
    return P.child_requests(_seeds(spark, data_dir), _unvisited(spark, data_dir, c), P.profile_pages(c), c)


def profile_harvest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole profile run, from seeds and captures to this round's post requests.

    Writes the search hits and the assembled timelines, and extends a copy of
    the visited store with the accounts collected.  Emits the next
    timeline-page requests of unvisited accounts still within their page
    budget, and the post requests of their assembled timelines.  Returns the
    post codes requested.  Private and visited accounts give nothing.
    """
    root = out_dir or S.work_dir(spark, "profile_run")
    c = _captures(spark, data_dir)
    hits = P.search_hits(c)
    hits.write.mode("overwrite").parquet(f"{root}/search_hits")
    hits = spark.read.parquet(f"{root}/search_hits")
    visited = read_table(spark, data_dir, "visited_users")
    unvisited = P.unvisited_users(P.public_users(hits), visited, _seeds(spark, data_dir))
    pages = P.profile_pages(c)
    timelines = P.assemble_timelines(pages, P.post_budgets(pages, BUDGET_SPEC, PAGE_CHUNK))
    timelines.write.mode("overwrite").parquet(f"{root}/timelines")
    timelines = spark.read.parquet(f"{root}/timelines")
    store = f"{root}/visited"
    if read_if_exists(spark, store) is None:
        visited.write.mode("overwrite").parquet(store)
    merged = P.visited_store_update(spark.read.parquet(store), P.collected_profiles(c))
    append_new(merged.filter("is_new").select("user_id", "added_at"), store, ["user_id"])
    # Next timeline pages of unvisited accounts, while within their budget.
    budgets = P.post_budgets(pages, BUDGET_SPEC, PAGE_CHUNK)
    next_pages = P.child_requests(_seeds(spark, data_dir), unvisited, pages, c).filter(
        "kind = 'timeline_page'").withColumnRenamed("key", "user_id").join(
        budgets.select("user_id", "extra_pages"), "user_id").filter("page_no <= extra_pages").join(
        unvisited.select("user_id"), "user_id", "left_semi")
    append_new(R.to_requests(next_pages, P.TIMELINE_PAGE, TIMELINE_PAGE_URL, ["user_id", "page_no"]),
               f"{root}/timeline_requests", ["url"])
    requests = P.profile_harvest(unvisited, timelines, c).select("user_id", "code", "position", "seed")
    requests.write.mode("overwrite").parquet(f"{root}/post_codes")
    written = spark.read.parquet(f"{root}/post_codes")
    append_new(R.to_requests(written, P.POST, POST_URL, ["user_id", "code", "seed"]),
               f"{root}/post_requests", ["url"])
    return written


def seed_account_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.seed_account_overlap(P.search_hits(_captures(spark, data_dir)))


def account_engagement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole timeline run: add the posts found to the posts table, then sum up each account.

    The table keeps each post as every run found it, and the newest row counts.  So
    newer counts take the place of older ones, late captures do not, and a rerun
    changes nothing.
    """
    path = out_dir or S.work_dir(spark, "posts")
    append_new(P.timeline_posts(_captures(spark, data_dir)), path, ["code", "captured_at", "capture_id", "pos"])
    return P.account_engagement(P.newest_posts(spark.read.parquet(path)))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole topic run over live videos and listed posts."""
    snapshots = L.live_snapshots(read_table(spark, data_dir, "live_captures"))
    return topics.hashtag_reach(snapshots, P.timeline_posts(_captures(spark, data_dir)))
