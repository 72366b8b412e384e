"""Builders for small invented test rows."""

from __future__ import annotations

import datetime as dt


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


LIVE_SCHEMA = ("capture_id string, kind string, url string, captured_at timestamp, capture_date date, "
               "video_id string, level int, ingested_at timestamp, body string")


def live_rows(spark, rows):
    """Live captures from ``(capture_id, kind, url, captured_at, video_id, body)`` tuples."""
    full = []
    for capture_id, kind, url, at, video_id, body in rows:
        t = ts(at)
        full.append((capture_id, kind, url, t, t.date(), video_id, None, t, body))
    return spark.createDataFrame(full, LIVE_SCHEMA)
