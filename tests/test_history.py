"""Positions and previous values over long histories."""

from __future__ import annotations

from capture_builders import ts

from capstan.functions.history import with_previous


def test_previous_value_carries_over_days(spark):
    rows = spark.createDataFrame([
        ("a", "1", ts("2026-03-01T10:00:00"), 5), ("a", "2", ts("2026-03-01T10:00:00"), None),
        ("a", "3", ts("2026-03-03T00:00:00"), 7), ("a", "4", ts("2026-03-03T09:00:00"), 9),
        ("a", "5", ts("2026-03-04T00:00:00"), 9), ("b", "6", ts("2026-03-03T00:00:00"), 1),
        (None, "7", ts("2026-03-03T00:00:00"), 2), (None, "8", ts("2026-03-05T00:00:00"), 3),
    ], "k string, capture_id string, at timestamp, v int")
    got = {r.capture_id: (r.position, r.previous) for r in with_previous(rows, "k", "at", "v").collect()}
    assert got == {"1": (0, None), "2": (1, 5), "3": (2, None), "4": (3, 7), "5": (4, 9), "6": (0, None),
                   "7": (0, None), "8": (1, 2)}


def test_no_rows_give_no_rows(spark):
    rows = spark.createDataFrame([], "k string, capture_id string, at timestamp, v int")
    assert with_previous(rows, "k", "at", "v").collect() == []
