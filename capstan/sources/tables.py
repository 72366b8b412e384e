"""The capture tables and how to read them.

Each table is one Parquet dataset under a data folder, ``<folder>/<name>.parquet``.
The schemas are declared here and applied on read, so a job never depends on
schema inference.  All ids are strings: channel ids reach 20 digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.session import configure

TABLE_SCHEMAS: dict[str, str] = {
    # Raw live-video responses: map polls, viewer lists, player metadata,
    # detail pages and post-broadcast pages.
    "live_captures": (
        "capture_id string, kind string, url string, captured_at timestamp, "
        "capture_date date, video_id string, level int, ingested_at timestamp, body string"
    ),
    # Old per-video CSV files, one row per file.
    "legacy_csv_files": "path string, modified_at timestamp, content string",
    # Profile searches, profiles, timeline pages, posts and tracked posts.
    "profile_captures": (
        "capture_id string, kind string, captured_at timestamp, seed string, user_id string, "
        "username string, code string, page_no int, tracker string, body string"
    ),
    "visited_users": "user_id string, added_at timestamp",
    "seed_lines": "line_no int, line string",
    # Channel directory polls, per-channel broadcast lists and broadcast details.
    "channel_captures": (
        "capture_id string, kind string, captured_at timestamp, capture_date date, "
        "channel_id string, broadcast_id string, body string"
    ),
    # Rental search pages and listing pages.
    "listing_captures": (
        "capture_id string, kind string, url string, captured_at timestamp, search string, body string"
    ),
    "media_files": (
        "path string, owner_kind string, owner_key string, file_name string, length bigint, "
        "modified_at timestamp, content binary"
    ),
    "request_queue": (
        "run_id string, kind string, url string, queued_at timestamp, context map<string,string>"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one capture table with its declared column names and types.

    Column selection and filters applied later still reach the Parquet scan.
    """
    configure(spark)  # the JSON readings of all jobs depend on it
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    cols = []
    for part in schema.split(", "):
        col_name, col_type = part.split(" ", 1)
        cols.append(F.col(col_name).cast(col_type).alias(col_name))
    return df.select(*cols)


def read_archive_as(spark: SparkSession, archive_path: str, name: str, kinds: list[str] | None = None) -> DataFrame:
    """One capture table's rows out of the compacted archive, in that table's
    layout, so every job can run on the archive.

    The archive is partitioned by ``kind`` and ``capture_date``, so filters on
    either column prune whole folders; ``kinds`` narrows the read up front.
    Parent keys come back out of ``context``; ``ingested_at`` is not kept in
    the archive and reads as the capture time (the archive holds first
    deliveries only).
    """
    archive = spark.read.parquet(archive_path).filter(F.col("source") == name)
    if kinds:
        archive = archive.filter(F.col("kind").isin(*kinds))
    cols = []
    for part in TABLE_SCHEMAS[name].split(", "):
        col_name, col_type = part.split(" ", 1)
        if col_name in ("capture_id", "kind", "url", "captured_at", "capture_date", "body"):
            value = F.col(col_name)
        elif col_name == "ingested_at":
            value = F.col("captured_at")
        else:
            value = F.col("context").getItem(col_name)
        cols.append(value.cast(col_type).alias(col_name))
    return archive.select(*cols)
