-- Listing links of search pages, resolved (DuckDB; regular expressions suffice for these pages).
WITH p AS (SELECT DISTINCT ON (capture_id) capture_id, url, body FROM listing_captures WHERE kind='listing_search' ORDER BY capture_id, captured_at),
a AS (SELECT capture_id, url, unnest(regexp_extract_all(body, '<a class="media-photo media-cover" href="([^"]*)"', 1)) AS href,
             generate_subscripts(regexp_extract_all(body, '<a class="media-photo media-cover" href="([^"]*)"', 1), 1) - 1 AS pos FROM p)
SELECT capture_id, CAST(pos AS INT) AS pos,
  CASE WHEN starts_with(href, '/') THEN regexp_extract(url, '^(https?://[^/]+)', 1) || replace(href, '&amp;', '&') ELSE replace(href, '&amp;', '&') END AS link
FROM a
