"""Rental listings: search pages, result links, listing pages and the CSV feed.

HTML is read once per page by a pandas UDF (``page_facts``); pages are
filtered by kind before it, since Spark cannot push filters through Python.
Everything after the scan (page numbers, request expansion, JSON typing,
deduplication, the feed) is plain Spark SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from capstan.functions import html as html_scan
from capstan.functions import json as J
from capstan.functions.delivery import DELIVERY, delivery_order, first_delivery, first_delivery_rows
from capstan.functions.html import LISTING_ANCHOR_CLASS, PAGE_FACTS_SCHEMA, scan_page
from capstan.functions.history import with_previous
from capstan.functions.medians import exact_medians

# The page scanner travels with the UDF, so executors need only the standard
# library and pandas, not this package.
cloudpickle.register_pickle_by_value(html_scan)

LISTING_SEARCH, LISTING = "listing_search", "listing"
OK, UNAVAILABLE, MALFORMED = "ok", "unavailable", "malformed"
NO_RESULTS_TEXT = "find any results that matched your criteria"


def _facts_udf(anchor_class: str | None):
    @pandas_udf(PAGE_FACTS_SCHEMA)
    def page_facts(body: pd.Series, url: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_page(b, u, anchor_class) for b, u in zip(body, url)])

    return page_facts


def page_facts(captures: DataFrame, kind: str, anchor_class: str | None = LISTING_ANCHOR_CLASS) -> DataFrame:
    """Pages of one kind with their scanned facts in column ``f``."""
    pages = captures.filter(F.col("kind") == kind)
    return pages.select(
        "capture_id", "url", "captured_at", "search",
        _facts_udf(anchor_class)(F.col("body"), F.col("url")).alias("f"),
        delivery_order(captures),
    )


def _last_page(f: Column) -> Column:
    digits = F.regexp_extract(f["pager_href"], r"page=([0-9]*)", 1)
    number = F.when(f["pager_href"].contains("page=") & (digits != ""), digits.try_cast("int"))
    no_results = F.coalesce(f["lead_text"].contains(NO_RESULTS_TEXT), F.lit(False))
    return F.coalesce(number, F.when(no_results, F.lit(0)).otherwise(F.lit(1)))


def search_page_counts(captures: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """The number of result pages each search page announces.

    Read from the second-last pager item; without it, 0 on a no-results page
    and 1 otherwise.
    """
    facts = facts if facts is not None else page_facts(captures, LISTING_SEARCH, None)
    return first_delivery(facts.select(
        "capture_id", "url", "search", _last_page(F.col("f")).cast("int").alias("last_page"), DELIVERY
    ))


def has_query_param(url: Column, name: str) -> Column:
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return F.exists(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1) == name)


def search_page_requests(counts: DataFrame) -> DataFrame:
    """Every result page of each search, from its first page's count."""
    first = counts.filter(~has_query_param(F.col("url"), "page") & (F.col("last_page") >= 1))
    sep = F.when(F.col("url").contains("?"), F.lit("&")).otherwise(F.lit("?"))
    pages = first.select("capture_id", "url", sep.alias("sep"),
                         F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("page_no"))
    return pages.select(
        "capture_id", F.col("page_no").cast("int").alias("page_no"),
        F.concat(F.col("url"), F.col("sep"), F.lit("page="), F.col("page_no").cast("string")).alias("url"),
    )


def listing_link_rows(captures: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Resolved listing links of every search page, with the capture time."""
    facts = facts if facts is not None else page_facts(captures, LISTING_SEARCH)
    links = facts.select(
        "capture_id", "captured_at", F.posexplode_outer(F.col("f.links")).alias("pos", "link"), DELIVERY
    )
    return first_delivery_rows(links).filter(F.col("pos").isNotNull()).select(
        "capture_id", F.col("pos").cast("int").alias("pos"), "link", "captured_at")


def listing_links(captures: DataFrame) -> DataFrame:
    return listing_link_rows(captures).select("capture_id", "pos", "link")


def listing_requests(links: DataFrame, captures: DataFrame) -> DataFrame:
    """Listing pages to fetch: each linked page once, unless already captured."""
    captured = captures.filter(F.col("kind") == LISTING).select(F.col("url").alias("link")).distinct()
    return links.join(captured, "link", "left_anti").groupBy("link").agg(
        F.count_distinct("capture_id").alias("pages"), F.min("captured_at").alias("first_seen")
    )


# Listing data fields: (output column, JSON path in the room options, type).
LISTING_FIELDS = [
    ("hosting_id", "$.airEventData.hosting_id", "string"),
    ("host_id", "$.hostId", "string"),
    ("nightly_price", "$.nightly_price", "string"),
    ("room_type", "$.airEventData.room_type", "string"),
    ("bed_type", "$.airEventData.bed_type", "string"),
    ("person_capacity", "$.airEventData.person_capacity", "int"),
    ("price", "$.airEventData.price", "double"),
    ("amenities", "$.airEventData.amenities", "array<int>"),
    ("cancel_policy", "$.airEventData.cancel_policy", "int"),
    ("rev_count", "$.airEventData.visible_review_count", "bigint"),
    ("accuracy_rating", "$.airEventData.accuracy_rating", "int"),
    ("rating_communication", "$.airEventData.communication_rating", "int"),
    ("rating_cleanliness", "$.airEventData.cleanliness_rating", "int"),
    ("rating_checkin", "$.airEventData.checkin_rating", "int"),
    ("satisfaction_guest", "$.airEventData.guest_satisfaction_overall", "int"),
    ("instant_book", "$.airEventData.instant_book_possible", "boolean"),
    ("response_time", "$.airEventData.response_time_shown", "double"),
]

LISTING_ROW_COLUMNS = ["capture_id", "url", "captured_at", *[f[0] for f in LISTING_FIELDS],
                       "response_rate", "status"]


def listing_page_rows(captures: DataFrame) -> DataFrame:
    """Each listing page typed into the listing row (repeats kept).

    No data tag gives a URL-only ``unavailable`` row; data that is not JSON
    gives ``malformed``.  ``response_rate`` is never published and stays NULL.
    """
    facts = page_facts(captures, LISTING, None).select(
        "capture_id", "url", "captured_at", F.col("f.meta_found").alias("found"),
        J.parse(F.col("f.meta_content")).alias("v"), DELIVERY,
    )
    status = (F.when(~F.col("found"), F.lit(UNAVAILABLE))
              .when(F.col("v").isNull(), F.lit(MALFORMED)).otherwise(F.lit(OK)))
    typed = facts.withColumn("status", status).select(
        "capture_id", "url", "captured_at",
        *[F.when(F.col("status") == OK, J.get("v", path, t)).alias(name) for name, path, t in LISTING_FIELDS],
        F.lit(None).cast("string").alias("response_rate"),
        "status", DELIVERY,
    )
    return typed


def listing_rows(captures: DataFrame) -> DataFrame:
    """Typed listing pages, the first delivery of each capture."""
    return first_delivery(listing_page_rows(captures))


# The feed's column order.
FEED_COLUMNS = [
    "instant_book", "satisfaction_guest", "rating_checkin", "bed_type", "person_capacity",
    "accuracy_rating", "rating_communication", "room_type", "hosting_id", "url", "amenities",
    "rev_count", "cancel_policy", "rating_cleanliness", "nightly_price", "host_id",
    "response_rate", "price", "response_time",
]

FEED_SCHEMA = (
    "instant_book boolean, satisfaction_guest int, rating_checkin int, bed_type string, "
    "person_capacity int, accuracy_rating int, rating_communication int, room_type string, "
    "hosting_id string, url string, amenities string, rev_count bigint, cancel_policy int, "
    "rating_cleanliness int, nightly_price string, host_id string, response_rate string, "
    "price double, response_time double"
)

# CSV dialect of the feed: RFC 4180 quoting, quotes doubled, values may span lines.
FEED_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                    "encoding": "UTF-8", "nullValue": "", "emptyValue": '""',
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for a quoted empty text while the feed is read; an unquoted one is NULL.
_EMPTY = "\u0001"


def feed_rows(rows: DataFrame) -> DataFrame:
    """The newest row of every listing URL, in feed layout (amenities as list text)."""
    newest = rows.groupBy("url").agg(
        F.max_by(F.struct(*[c for c in LISTING_ROW_COLUMNS if c != "url"]),
                 F.struct("captured_at", "capture_id")).alias("n")
    ).select("url", "n.*")
    amenities = F.when(
        F.col("amenities").isNotNull(),
        F.concat(F.lit("["), F.array_join(F.col("amenities").cast("array<string>"), ", "), F.lit("]")),
    )
    return newest.withColumn("amenities", amenities).select(*FEED_COLUMNS)


def export_listings(feed: DataFrame, path: str) -> None:
    """Write the feed as CSV with a header row."""
    feed.write.mode("overwrite").options(**FEED_CSV_OPTIONS).csv(path)


def read_listings(spark, path: str) -> DataFrame:
    """Read a feed written by ``export_listings`` back with its declared types."""
    feed = spark.read.schema(FEED_SCHEMA).options(**FEED_CSV_OPTIONS | {"emptyValue": _EMPTY}).csv(path)
    return feed.select(*[F.when(F.col(c) != _EMPTY, F.col(c)).when(F.col(c) == _EMPTY, "").alias(c)
                         if kind == "string" else F.col(c) for c, kind in feed.dtypes])


def host_listing_counts(feed: DataFrame) -> DataFrame:
    """Per host: listings, entire homes and price range in the feed."""
    rows = feed.filter(F.col("hosting_id").isNotNull() & F.col("host_id").isNotNull())
    return rows.groupBy("host_id").agg(
        F.count_distinct("hosting_id").alias("listings"),
        F.count_distinct(F.when(F.col("room_type") == "Entire home/apt", F.col("hosting_id"))).alias("entire_homes"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.avg("price").alias("avg_price"),
    )


def normalize_url(url: Column) -> Column:
    """Drop the fragment and sort the ``&``-separated query parameters as text."""
    no_fragment = F.substring_index(url, "#", 1)
    has_query = no_fragment.contains("?")
    base = F.substring_index(no_fragment, "?", 1)
    query = F.regexp_extract(no_fragment, r"\?(.*)$", 1)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.when(has_query, F.concat(base, F.lit("?"), sorted_query)).otherwise(no_fragment)


def pending_requests(queue: DataFrame, captured_urls: DataFrame | None = None) -> DataFrame:
    """One request per normalised URL per run; optionally drop captured URLs."""
    q = queue.select("run_id", normalize_url(F.col("url")).alias("url"), "kind", "queued_at")
    folded = q.groupBy("run_id", "url").agg(
        F.min(F.struct("queued_at", "kind")).alias("first"), F.count(F.lit(1)).alias("times_queued")
    ).select("run_id", "url", "first.kind", "first.queued_at", "times_queued")
    if captured_urls is None:
        return folded
    done = captured_urls.filter(F.col("url").isNotNull()).select(normalize_url(F.col("url")).alias("url")).distinct()
    return folded.join(done, "url", "left_anti").select("run_id", "url", "kind", "queued_at", "times_queued")


def listing_price_history(rows: DataFrame) -> DataFrame:
    """Per listing URL: captures, the first and latest nightly price, and how
    many times the price changed between consecutive readable captures.

    Only ``ok`` rows count.
    """
    ok = rows.filter(F.col("status") == OK)
    changed = with_previous(ok, "url", "captured_at", "nightly_price").withColumn(
        "changed", (F.col("previous") != F.col("nightly_price")).cast("int"))
    order = F.struct("captured_at", "capture_id")
    return changed.groupBy("url").agg(
        F.count(F.lit(1)).alias("captures"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
        F.min_by("nightly_price", order).alias("first_price"),
        F.max_by("nightly_price", order).alias("last_price"),
        F.count_distinct("nightly_price").alias("prices"),
        F.coalesce(F.sum("changed"), F.lit(0)).cast("bigint").alias("price_changes"),
    )


def searched_place_report(captures: DataFrame) -> DataFrame:
    """Per searched place: the listings its result pages show, how many of them are
    captured, and the prices and ratings of those.

    A listing is known by its address, the URL without query and fragment, and
    described by its newest readable capture.  It counts once per place.
    """
    def address(url: str) -> Column:
        return F.regexp_extract(url, "^[^?#]*", 0).alias("address")

    pages = captures.filter(F.col("kind") == LISTING_SEARCH).groupBy("search").agg(F.count_distinct("capture_id").alias("pages"))
    links = page_facts(captures, LISTING_SEARCH).select("search", F.explode("f.links").alias("link"))
    shown = links.select("search", address("link")).distinct()
    newest = listing_page_rows(captures).filter(F.col("status") == OK).groupBy(address("url")).agg(
        F.max_by(F.struct("room_type", "price", "satisfaction_guest"), F.struct("captured_at", "capture_id")).alias("data"))
    listings = shown.join(newest, "address", "left").select("search", F.col("data").isNotNull().alias("captured"), "data.*")
    summary = listings.groupBy("search").agg(
        F.count("*").alias("listed"), F.count_if("captured").alias("captured"),
        F.count_if(F.col("room_type") == "Entire home/apt").alias("entire_homes"),
        F.min("price").alias("min_price"), F.avg("price").alias("avg_price"), F.max("price").alias("max_price"),
        F.count("satisfaction_guest").alias("rated"), F.avg("satisfaction_guest").alias("avg_satisfaction"))
    whole = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("listed", "captured", "entire_homes", "rated")]
    return pages.join(summary, "search", "left").join(exact_medians(listings, "search", "price"), "search", "left").select(
        "search", "pages", *whole[:3], "min_price", F.col("median").alias("median_price"), "avg_price", "max_price", whole[3],
        "avg_satisfaction")
