-- Result-page counts of search pages (DuckDB; regular expressions suffice for these pages).
WITH p AS (SELECT DISTINCT ON (capture_id) capture_id, url, search, body FROM listing_captures WHERE kind='listing_search' ORDER BY capture_id, captured_at),
u AS (SELECT *, regexp_extract(body, '<ul class="list-unstyled">(.*?)</ul>', 1) AS pager FROM p),
l AS (SELECT *, regexp_extract_all(pager, '<li>(.*?)</li>', 1) AS items FROM u),
h AS (SELECT *, CASE WHEN len(items) >= 2 THEN regexp_extract(items[-2], 'href="([^"]*)"', 1) END AS href FROM l),
d AS (SELECT *, CASE WHEN contains(href, 'page=') THEN regexp_extract(href, 'page=([0-9]*)', 1) END AS digits FROM h)
SELECT capture_id, url, search,
  CAST(CASE WHEN digits IS NOT NULL AND digits <> '' THEN CAST(digits AS INT)
       WHEN contains(coalesce(regexp_extract(body, '<p class="[^"]*text-lead[^"]*">(.*?)</p>', 1), ''), 'find any results that matched your criteria') THEN 0 ELSE 1 END AS INT) AS last_page
FROM d
