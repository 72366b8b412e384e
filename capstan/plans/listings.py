"""Listing runs over ``listing_captures`` (and ``request_queue``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan import session as S
from capstan.operators import listings as L
from capstan.sources.sinks import append_new
from capstan.sources.tables import read_table


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_captures")


def search_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.search_page_counts(_captures(spark, data_dir))


def search_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.search_page_requests(L.search_page_counts(_captures(spark, data_dir)))


# The run id given to the listing requests found on search pages.
LISTING_LINK_RUN = "listing-links"


def listing_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listing links of every search page, also emitted as the listing work
    list through ``pending_requests`` (one request per normalised URL, none for
    pages already captured)."""
    root = out_dir or S.work_dir(spark, "listing_links")
    c = _captures(spark, data_dir)
    rows = L.listing_link_rows(c)
    rows.write.mode("overwrite").parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    queue = links.select(
        F.lit(LISTING_LINK_RUN).alias("run_id"), F.lit(L.LISTING).alias("kind"), F.col("link").alias("url"),
        F.col("captured_at").alias("queued_at"),
        F.create_map(F.lit("capture_id"), F.col("capture_id")).alias("context"))
    append_new(L.pending_requests(queue, c.select("url")), f"{root}/requests", ["run_id", "url"])
    return links.select("capture_id", "pos", "link")


def listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _captures(spark, data_dir)
    return L.listing_requests(L.listing_link_rows(c), c)


def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.listing_rows(_captures(spark, data_dir))


def listing_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole listing run: export the newest row of every listing as the CSV
    feed and return the feed as read back from the written files."""
    path = out_dir or S.work_dir(spark, "listing_feed")
    L.export_listings(L.feed_rows(L.listing_rows(_captures(spark, data_dir))), path)
    return L.read_listings(spark, path)


def host_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.host_listing_counts(listing_export(spark, data_dir))


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated request queue without URLs any live or listing capture holds."""
    captured = read_table(spark, data_dir, "live_captures").select("url").unionByName(
        _captures(spark, data_dir).select("url"))
    return L.pending_requests(read_table(spark, data_dir, "request_queue"), captured)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.listing_price_history(L.listing_rows(_captures(spark, data_dir)))


def searched_place_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.searched_place_report(_captures(spark, data_dir))
