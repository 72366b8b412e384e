"""Listing jobs on small invented pages."""

from __future__ import annotations

from capture_builders import ts

from capstan.functions.html import scan_page
from capstan.operators import listings as L

SCHEMA = "capture_id string, kind string, url string, captured_at timestamp, search string, body string"


def caps(spark, rows):
    return spark.createDataFrame([(c, k, u, ts("2026-03-02T00:00:00"), "s", b) for c, k, u, b in rows], SCHEMA)


PAGER = ('<ul class="list-unstyled"><li><a href="?page=1">1</a></li><li><a href="/s/x?page=3&x=1">3</a></li>'
         '<li><a href="#">Next</a></li></ul>')


def test_scan_page_pager_anchors_and_broken_html():
    html = ('<div><a class="media-photo media-cover" href="/rooms/7?a=1&amp;b=2">x</a>'
            '<a class="media-photo media-cover wide" href="/rooms/8">y</a>' + PAGER + '<p class="text-lead">hi')
    facts = scan_page(html, "https://h.test/s/x")
    assert facts["links"] == ["https://h.test/rooms/7?a=1&b=2"]
    assert facts["pager_items"] == 3 and facts["pager_href"] == "/s/x?page=3&x=1"
    assert scan_page("<<<>>><a href=", None)["links"] == []


def test_search_counts_and_requests(spark):
    c = caps(spark, [
        ("a", "listing_search", "https://h.test/s/x?guests=2", PAGER),
        ("b", "listing_search", "https://h.test/s/y",
         '<p class="text-lead">We could not find any results that matched your criteria</p>'),
        ("c", "listing_search", "https://h.test/s/z", "<p>nothing</p>"),
        ("d", "listing_search", "https://h.test/s/x?page=2", PAGER),
    ])
    counts = {r.capture_id: r.last_page for r in L.search_page_counts(c).collect()}
    assert counts == {"a": 3, "b": 0, "c": 1, "d": 3}
    reqs = sorted((r.capture_id, r.page_no, r.url) for r in L.search_page_requests(L.search_page_counts(c)).collect())
    assert reqs == [("a", 1, "https://h.test/s/x?guests=2&page=1"), ("a", 2, "https://h.test/s/x?guests=2&page=2"),
                    ("a", 3, "https://h.test/s/x?guests=2&page=3"), ("c", 1, "https://h.test/s/z?page=1")]


def test_listing_rows_and_feed_round_trip(spark, tmp_path):
    content = ('{&quot;hostId&quot;: &quot;9&quot;, &quot;nightly_price&quot;: &quot;&amp;pound;69&quot;, '
               '&quot;airEventData&quot;: {&quot;hosting_id&quot;: &quot;40&quot;, &quot;room_type&quot;: '
               '&quot;Flat, \\&quot;quiet\\&quot; café&quot;, &quot;amenities&quot;: [1, 2], &quot;price&quot;: 69.5}}')
    c = caps(spark, [
        ("ok", "listing", "https://h.test/rooms/40", f'<meta id="_bootstrap-room_options" content="{content}">'),
        ("none", "listing", "https://h.test/rooms/41", "<html></html>"),
        ("bad", "listing", "https://h.test/rooms/42", '<meta id="_bootstrap-room_options" content="{nope">'),
    ])
    rows = {r.capture_id: r for r in L.listing_rows(c).collect()}
    assert rows["ok"].nightly_price == "&pound;69" and rows["ok"].amenities == [1, 2]
    assert rows["ok"].room_type == 'Flat, "quiet" café' and rows["ok"].price == 69.5
    assert rows["none"].status == "unavailable" and rows["bad"].status == "malformed"
    path = str(tmp_path / "feed")
    L.export_listings(L.feed_rows(L.listing_rows(c)), path)
    back = {r.url: r for r in L.read_listings(spark, path).collect()}
    assert back["https://h.test/rooms/40"].room_type == 'Flat, "quiet" café'
    assert back["https://h.test/rooms/40"].amenities == "[1, 2]"
    assert back["https://h.test/rooms/41"].host_id is None and back["https://h.test/rooms/41"].amenities is None


def test_pending_requests_normalise(spark):
    queue = spark.createDataFrame([
        ("r", "k2", "https://a.test/p?y=2&x=1#f", ts("2026-03-02T00:00:00"), {}),
        ("r", "k1", "https://a.test/p?x=1&y=2", ts("2026-03-02T00:00:00"), {}),
        ("r", "k1", "https://a.test/done", ts("2026-03-02T00:00:00"), {}),
    ], "run_id string, kind string, url string, queued_at timestamp, context map<string,string>")
    captured = spark.createDataFrame([("https://a.test/done#top",)], "url string")
    got = [tuple(r) for r in L.pending_requests(queue, captured).collect()]
    assert got == [("r", "https://a.test/p?x=1&y=2", "k1", ts("2026-03-02T00:00:00").replace(tzinfo=None), 2)]


def test_feed_keeps_values_exactly(spark, tmp_path):
    from capstan.operators import listings as T

    blank = {c: None for c in T.FEED_COLUMNS}
    values = [" Private room ", "", None, 'a "quoted", word', "two\nlines"]
    rows = [tuple((blank | {"url": str(k), "room_type": v}).values()) for k, v in enumerate(values)]
    feed = spark.createDataFrame(rows, T.FEED_SCHEMA)
    T.export_listings(feed, str(tmp_path / "feed"))
    got = {r.url: r.room_type for r in T.read_listings(spark, str(tmp_path / "feed")).collect()}
    assert got == {str(k): v for k, v in enumerate(values)}
