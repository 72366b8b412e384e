"""Profiles and posts: seeds, searches, profiles, timeline pages, posts.

Input is a ``profile_captures`` DataFrame plus the ``seed_lines`` file and the
``visited_users`` store.  "Newest" always means the largest ``captured_at``,
then the largest ``capture_id``; it is computed with ``max_by`` aggregations,
which combine on the map side, so an account found under many seeds costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.functions import json as J
from capstan.functions.delivery import DELIVERY, delivery_order, first_delivery

USER_SEARCH, PROFILE, TIMELINE_PAGE, POST, TRACKED_POST = (
    "user_search", "profile", "timeline_page", "post", "tracked_post")
OK, MALFORMED = "ok", "malformed"

# Smallest budget a percentage spec can give, in posts.
MIN_PERCENT_BUDGET = 12
# White space stripped from seed lines.
SEED_WHITESPACE = " \t\r\n"


def _newest(value: Column) -> Column:
    return F.max_by(value, F.struct("captured_at", "capture_id"))


def seed_keys(seed_lines: DataFrame) -> DataFrame:
    """Clean, distinct seeds: stripped, non-empty, compared exactly."""
    seeds = seed_lines.select(
        F.btrim(F.col("line"), F.lit(SEED_WHITESPACE)).alias("seed"), "line_no"
    ).filter(F.col("seed") != "")
    return seeds.groupBy("seed").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines")
    )


def search_hits(captures: DataFrame) -> DataFrame:
    """One ranked row per account in the newest search of each seed.

    The newest capture is chosen per seed before its body is parsed; map-side
    partial aggregation keeps one body per seed per task.
    """
    searches = captures.filter((F.col("kind") == USER_SEARCH) & F.col("seed").isNotNull())
    newest = searches.groupBy("seed").agg(
        _newest(F.struct("captured_at", "body")).alias("n")
    ).select("seed", "n.captured_at", J.parse(F.col("n.body")).alias("v"))
    users = newest.select(
        "seed", "captured_at",
        F.posexplode(J.get("v", "$.users", "array<variant>")).alias("pos", "u"),
    )
    pk = J.get("u", "$.user.pk", "string")
    return users.filter(pk.isNotNull()).select(
        "seed", (F.col("pos") + 1).cast("int").alias("rank"), pk.alias("user_id"),
        J.get("u", "$.user.username", "string").alias("username"),
        J.get("u", "$.user.is_private", "boolean").alias("is_private"),
        "captured_at",
    )


def public_users(hits: DataFrame) -> DataFrame:
    return hits.filter(F.col("is_private") == F.lit(False)).select("seed", "rank", "user_id", "username")


def unvisited_users(public: DataFrame, visited: DataFrame, seeds: DataFrame) -> DataFrame:
    """Public accounts not yet collected, once each, with their first hit.

    Hits are ordered by the seed's line in the seed file (seeds not in it come
    after, by text), then by rank.  A visited account only removes itself.
    """
    fresh = public.join(visited.select("user_id").distinct(), "user_id", "left_anti")
    ranked = fresh.join(seeds.select("seed", "first_line"), "seed", "left")
    order = F.struct(
        F.col("first_line").isNull().alias("unlisted"), F.col("first_line"), F.col("seed"), F.col("rank")
    )
    return ranked.groupBy("user_id").agg(
        F.min_by(F.struct("seed", "rank", "username"), order).alias("h")
    ).select("user_id", "h.seed", "h.rank", "h.username")


def collected_profiles(captures: DataFrame) -> DataFrame:
    """``(user_id, captured_at)`` of every parsable profile capture with an id."""
    profiles = captures.filter(F.col("kind") == PROFILE).select(
        "capture_id", "captured_at", J.parse("body").alias("v")
    )
    uid = J.get("v", "$.user.id", "string")
    return profiles.select("capture_id", "captured_at", uid.alias("user_id")).filter(
        F.col("user_id").isNotNull()
    )


def visited_store_update(visited: DataFrame | None, collected: DataFrame) -> DataFrame:
    """The visited set extended by the accounts collected now.

    Stored ids keep their earliest ``added_at``; new ids get the time of their
    first profile capture and ``is_new``.  Merging again adds nothing.
    """
    parts = [collected.select("user_id", F.col("captured_at").alias("t"), F.lit(False).alias("stored"))]
    if visited is not None:
        parts.append(visited.select("user_id", F.col("added_at").alias("t"), F.lit(True).alias("stored")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    merged = stacked.groupBy("user_id").agg(
        F.bool_or("stored").alias("stored"),
        F.min(F.when(F.col("stored"), F.col("t"))).alias("stored_at"),
        F.min("t").alias("first_at"),
    )
    return merged.select(
        "user_id",
        F.when(F.col("stored"), F.col("stored_at")).otherwise(F.col("first_at")).alias("added_at"),
        (~F.col("stored")).alias("is_new"),
    )


PROFILE_PAGE_COLUMNS = [
    "capture_id", "captured_at", "user_id", "page_no", "media_count", "end_cursor",
    "has_next_page", "codes", "status",
]


def profile_pages(captures: DataFrame) -> DataFrame:
    """One row per profile (page 0) or timeline page capture."""
    pages = captures.filter(F.col("kind").isin(PROFILE, TIMELINE_PAGE)).select(
        "capture_id", "captured_at", "kind", F.col("user_id").alias("row_user"),
        F.col("page_no").alias("row_page"), J.parse("body").alias("v"), delivery_order(captures),
    )
    is_profile = F.col("kind") == PROFILE
    ok = F.col("v").isNotNull()
    media = F.when(is_profile, J.get("v", "$.user.media", "variant")).otherwise(J.get("v", "$.media", "variant"))
    codes = F.coalesce(
        F.transform(J.get(media, "$.nodes", "array<variant>"), lambda n: J.get(n, "$.code", "string")),
        F.array().cast("array<string>"),
    )
    typed = pages.select(
        "capture_id", "captured_at",
        F.when(is_profile & ok, J.get("v", "$.user.id", "string")).otherwise(F.col("row_user")).alias("user_id"),
        F.when(is_profile, F.lit(0)).otherwise(F.col("row_page")).cast("int").alias("page_no"),
        F.when(ok, J.get(media, "$.count", "bigint")).alias("media_count"),
        F.when(ok, J.get(media, "$.page_info.end_cursor", "string")).alias("end_cursor"),
        F.when(ok, J.get(media, "$.page_info.has_next_page", "boolean")).alias("has_next_page"),
        F.when(ok, codes).alias("codes"),
        F.when(ok, F.lit(OK)).otherwise(F.lit(MALFORMED)).alias("status"), DELIVERY,
    )
    return first_delivery(typed, ["capture_id", "captured_at"])


def newest_pages(pages: DataFrame) -> DataFrame:
    """The newest ``ok`` row of each user's page number."""
    ok = pages.filter((F.col("status") == OK) & F.col("user_id").isNotNull())
    return ok.groupBy("user_id", "page_no").agg(
        _newest(F.struct("capture_id", "captured_at", "media_count", "end_cursor", "has_next_page", "codes")).alias("n")
    ).select("user_id", "page_no", "n.*")


def post_budgets(pages: DataFrame, spec: int | str = 100, chunk: int = 12) -> DataFrame:
    """How many posts to collect per profile, and how many extra pages that takes.

    ``spec`` is a post count, ``'N%'`` of the profile's media count (at least
    12), or ``'default'`` (no budget, no extra pages).  A budget of 0 or above
    the media count becomes the media count.  The first page is free.
    """
    profiles = newest_pages(pages).filter(F.col("page_no") == 0)
    c = F.col("media_count")
    if isinstance(spec, str) and spec == "default":
        budget = F.lit(None).cast("bigint")
        extra = F.lit(0)
    else:
        if isinstance(spec, str) and spec.endswith("%"):
            pct = float(spec[:-1])
            share = F.ceil(c * F.lit(pct) / F.lit(100)).cast("bigint")
            raw = F.greatest(F.lit(MIN_PERCENT_BUDGET).cast("bigint"), share)
        else:
            raw = F.lit(int(spec)).cast("bigint")
        budget = F.when((raw == 0) | (raw > c), c).otherwise(raw)
        extra = F.ceil(budget / F.lit(chunk))
    return profiles.select(
        "user_id", "media_count", budget.alias("budget"), extra.cast("int").alias("extra_pages")
    )


def assemble_timelines(pages: DataFrame, budgets: DataFrame) -> DataFrame:
    """Each user's posts in timeline order, within the page budget.

    Page 0 is kept; page n is kept when n is within the budget's extra pages
    and pages 0 to n-1 are all kept and each promised a next page.  Only pages
    within the budget enter the per-user window, so its size is bounded by the
    budget, not by how many pages were captured.
    """
    newest = newest_pages(pages).join(budgets.select("user_id", "extra_pages"), "user_id")
    within = newest.filter((F.col("page_no") >= 0) & (F.col("page_no") <= F.col("extra_pages")))
    by_user = Window.partitionBy("user_id").orderBy("page_no")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    flagged = within.select(
        "user_id", "page_no", "codes",
        F.count(F.lit(1)).over(before).alias("pages_before"),
        F.coalesce(F.bool_and(F.coalesce("has_next_page", F.lit(False))).over(before), F.lit(True))
         .alias("more_before"),
    )
    kept = flagged.filter((F.col("pages_before") == F.col("page_no")) & F.col("more_before"))
    offsets = kept.select(
        "user_id", "page_no", "codes",
        F.coalesce(F.sum(F.size("codes")).over(before), F.lit(0)).alias("offset"),
    )
    return offsets.select(
        "user_id", "page_no", "offset", F.posexplode("codes").alias("i", "code")
    ).select(
        "user_id", (F.col("offset") + F.col("i")).cast("int").alias("position"), "page_no", "code"
    )


def latest_profiles(captures: DataFrame) -> DataFrame:
    """The newest profile document per account, and how many versions exist."""
    profiles = first_delivery(captures.filter(F.col("kind") == PROFILE).select(
        "capture_id", "captured_at", J.parse("body").alias("v"), delivery_order(captures)
    ).select(
        "capture_id", "captured_at",
        J.get("v", "$.user.id", "string").alias("user_id"),
        J.get("v", "$.user.username", "string").alias("username"),
        J.get("v", "$.user.media.count", "bigint").alias("media_count"),
        DELIVERY,
    ).filter(F.col("user_id").isNotNull()), ["capture_id", "captured_at"])
    return profiles.groupBy("user_id").agg(
        _newest(F.struct("capture_id", "captured_at", "username", "media_count")).alias("n"),
        F.count(F.lit(1)).alias("versions"),
    ).select("user_id", "n.capture_id", "n.captured_at", "n.username", "n.media_count", "versions")


POST_DOCUMENT_COLUMNS = [
    "capture_id", "captured_at", "kind", "code", "user_id", "tracker", "is_video", "video_url",
    "display_src", "status",
]


def post_documents(captures: DataFrame) -> DataFrame:
    """Every post and tracked-post capture typed."""
    posts = captures.filter(F.col("kind").isin(POST, TRACKED_POST)).select(
        "capture_id", "captured_at", "kind", "code", "user_id", "tracker", J.parse("body").alias("v"),
        delivery_order(captures),
    )
    media = J.get("v", "$.media", "variant")
    ok = F.coalesce(F.schema_of_variant(media).startswith("OBJECT"), F.lit(False))
    typed = posts.select(
        "capture_id", "captured_at", "kind", "code", "user_id", "tracker",
        F.when(ok, J.get(media, "$.is_video", "boolean")).alias("is_video"),
        F.when(ok, J.get(media, "$.video_url", "string")).alias("video_url"),
        F.when(ok, J.get(media, "$.display_src", "string")).alias("display_src"),
        F.when(ok, F.lit(OK)).otherwise(F.lit(MALFORMED)).alias("status"), DELIVERY,
    )
    return first_delivery(typed, ["capture_id", "captured_at"])


def post_media(documents: DataFrame) -> DataFrame:
    """Each post's media URL and stored file name.

    Videos use ``video_url`` and keep its query string in the file name; images
    use ``display_src`` and drop it.
    """
    ok = documents.filter((F.col("status") == OK) & (F.col("kind") == POST) & F.col("code").isNotNull())
    newest = ok.groupBy("code").agg(
        _newest(F.struct("user_id", "is_video", "video_url", "display_src")).alias("n")
    ).select("code", "n.*")
    video = F.coalesce(F.col("is_video"), F.lit(False))
    url = F.when(video, F.col("video_url")).otherwise(F.col("display_src"))
    base = F.substring_index(url, "/", -1)
    name = F.when(video, base).otherwise(F.substring_index(base, "?", 1))
    return newest.select("code", "user_id", "is_video", url.alias("media_url"), name.alias("file_name"))


def profiled_users(pages: DataFrame) -> DataFrame:
    """Accounts with an ``ok`` profile (page 0)."""
    return pages.filter((F.col("status") == OK) & (F.col("page_no") == 0)).select("user_id").distinct()


def post_catalog(hits: DataFrame, pages: DataFrame, documents: DataFrame, media: DataFrame,
                 media_files: DataFrame) -> DataFrame:
    """Account -> post -> stored media, keeping accounts without profile or posts."""
    accounts = hits.select("user_id").distinct()
    profiled = profiled_users(pages).select("user_id", F.lit(True).alias("has_profile"))
    posts = documents.filter((F.col("status") == OK) & (F.col("kind") == POST)).select(
        "user_id", "code").filter(F.col("code").isNotNull()).distinct()
    stored = media_files.filter(F.col("owner_kind") == "post").groupBy(
        F.col("owner_key").alias("code")).agg(F.min("path").alias("media_path"))
    return accounts.join(profiled, "user_id", "left").join(posts, "user_id", "left").join(
        media.select("code", "is_video"), "code", "left").join(stored, "code", "left").select(
        "user_id", F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile"), "code",
        "is_video", "media_path",
    )


def untracked_video_posts(media: DataFrame, pages: DataFrame, captures: DataFrame) -> DataFrame:
    """Video posts of profiled accounts that no tracked-post capture covers yet."""
    tracked = captures.filter(F.col("kind") == TRACKED_POST).select("code").filter(F.col("code").isNotNull()).distinct()
    return media.filter(F.col("is_video") == F.lit(True)).join(
        profiled_users(pages), "user_id", "left_semi"
    ).join(tracked, "code", "left_anti").select("code", "user_id")


def child_requests(seeds: DataFrame, unvisited: DataFrame, pages: DataFrame, captures: DataFrame) -> DataFrame:
    """Next profile work list: ``(kind, key, page_no, cursor)``.

    Seeds never searched, unvisited accounts without a profile capture, the next
    timeline page after each newest page that promises one (when not captured),
    and every listed post code without a post capture.
    """
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    searched = captures.filter(F.col("kind") == USER_SEARCH).select("seed").filter(F.col("seed").isNotNull()).distinct()
    search = seeds.select("seed").join(searched, "seed", "left_anti").select(
        F.lit(USER_SEARCH).alias("kind"), F.col("seed").alias("key"), null_int.alias("page_no"),
        null_str.alias("cursor"))
    profiled = captures.filter(F.col("kind") == PROFILE).select("user_id").filter(
        F.col("user_id").isNotNull()).distinct()
    profile = unvisited.select("user_id").join(profiled, "user_id", "left_anti").select(
        F.lit(PROFILE).alias("kind"), F.col("user_id").alias("key"), null_int.alias("page_no"),
        null_str.alias("cursor"))
    have_page = captures.filter(F.col("kind") == TIMELINE_PAGE).select("user_id", "page_no").filter(
        F.col("user_id").isNotNull() & F.col("page_no").isNotNull()).distinct()
    following = newest_pages(pages).filter(
        (F.col("has_next_page") == F.lit(True)) & (F.coalesce(F.col("end_cursor"), F.lit("")) != "")
    ).select("user_id", (F.col("page_no") + 1).cast("int").alias("page_no"), F.col("end_cursor").alias("cursor"))
    timeline = following.join(have_page, ["user_id", "page_no"], "left_anti").select(
        F.lit(TIMELINE_PAGE).alias("kind"), F.col("user_id").alias("key"), "page_no", "cursor")
    fetched = captures.filter(F.col("kind") == POST).select("code").filter(F.col("code").isNotNull()).distinct()
    listed = pages.filter(F.col("status") == OK).select(F.explode("codes").alias("code")).filter(
        F.col("code").isNotNull())
    post = listed.join(fetched, "code", "left_anti").select(
        F.lit(POST).alias("kind"), F.col("code").alias("key"), null_int.alias("page_no"), null_str.alias("cursor"))
    return search.unionByName(profile).unionByName(timeline).unionByName(post).distinct()


def profile_harvest(unvisited: DataFrame, timelines: DataFrame, captures: DataFrame) -> DataFrame:
    """This round's post requests: timeline codes of unvisited accounts, within
    budget, that have no post capture yet."""
    fetched = captures.filter(F.col("kind") == POST).select("code").filter(F.col("code").isNotNull()).distinct()
    return timelines.filter(F.col("code").isNotNull()).join(unvisited.select("user_id", "seed"), "user_id").join(
        fetched, "code", "left_anti"
    ).groupBy("user_id", "code").agg(
        F.min("position").alias("position"), F.first("seed").alias("seed")
    )


def seed_account_overlap(hits: DataFrame) -> DataFrame:
    """Accounts returned by the searches of two or more seeds."""
    return hits.groupBy("user_id").agg(
        F.count_distinct("seed").alias("seeds"),
        F.array_sort(F.collect_set("seed")).alias("seed_list"),
        F.min("rank").alias("best_rank"),
    ).filter(F.col("seeds") >= 2)


def timeline_posts(captures: DataFrame) -> DataFrame:
    """The posts listed by profiles and timeline pages, each as its newest capture shows it.

    A code is one post.  Elements without a code or an owner are left out.
    """
    v = J.parse("body")
    nodes = F.when(F.col("kind") == PROFILE, J.get(v, "$.user.media.nodes", "array<variant>")).when(
        F.col("kind") == TIMELINE_PAGE, J.get(v, "$.media.nodes", "array<variant>"))
    listed = captures.filter(F.col("kind").isin(PROFILE, TIMELINE_PAGE)).select(
        "captured_at", "capture_id", F.posexplode(nodes).alias("pos", "node"))
    fields = {"user_id": ("owner.id", "string"), "posted_at": ("date", "bigint"), "caption": ("caption", "string"),
              "is_video": ("is_video", "boolean"), "likes": ("likes.count", "bigint"), "comments": ("comments.count", "bigint"),
              "video_views": ("video_views", "bigint"), "display_src": ("display_src", "string"),
              "thumbnail_src": ("thumbnail_src", "string")}
    typed = listed.select(J.get("node", "$.code", "string").alias("code"), "captured_at", "capture_id", "pos",
                          *[J.get("node", f"$.{path}", kind).alias(name) for name, (path, kind) in fields.items()])
    return newest_posts(typed.filter("code is not null and user_id is not null").withColumn(
        "posted_at", F.timestamp_seconds("posted_at")))


def newest_posts(posts: DataFrame) -> DataFrame:
    """One row per code: the one captured last."""
    rest = [c for c in posts.columns if c != "code"]
    return posts.groupBy("code").agg(
        F.max_by(F.struct(*rest), F.struct("captured_at", "capture_id", "pos")).alias("newest")).select("code", "newest.*")


def account_engagement(posts: DataFrame) -> DataFrame:
    """Per account: its posts, their likes, comments and views, and its most liked post."""
    likes = F.coalesce("likes", F.lit(0).cast("bigint"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)

    return posts.groupBy("user_id").agg(
        F.count("*").alias("posts"), F.count_if("is_video").alias("videos"), total("likes"), total("comments"), total("video_views"),
        F.min("posted_at").alias("first_post_at"), F.max("posted_at").alias("last_post_at"),
        F.min_by("code", F.struct(-likes, "code")).alias("top_code"), F.max(likes).alias("top_likes"))
