-- Listings, prices and ratings per searched place (DuckDB; regular expressions suffice for these pages).
WITH s AS (SELECT search, capture_id, url, body FROM listing_captures WHERE kind = 'listing_search'),
a AS (SELECT search, url, unnest(regexp_extract_all(body, '<a class="media-photo media-cover" href="([^"]*)"', 1)) AS href FROM s),
k AS (SELECT DISTINCT search, regexp_extract(CASE WHEN starts_with(href, '/') THEN regexp_extract(url, '^(https?://[^/]+)', 1) || href ELSE href END, '^[^?#]*') AS address FROM a),
p AS (SELECT url, captured_at, capture_id, replace(replace(replace(replace(replace(regexp_extract(body, '<meta id="_bootstrap-room_options" content="([^"]*)"', 1),
        '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&') AS c FROM listing_captures WHERE kind = 'listing'),
d AS (SELECT DISTINCT ON (address) regexp_extract(url, '^[^?#]*') AS address, CAST(c AS JSON) AS j FROM p WHERE json_valid(c)
      ORDER BY address, captured_at DESC, capture_id DESC),
f AS (SELECT k.search, d.address IS NOT NULL AS captured, j->>'$.airEventData.room_type' AS room_type,
             TRY_CAST(j->>'$.airEventData.price' AS DOUBLE) AS price, TRY_CAST(j->>'$.airEventData.guest_satisfaction_overall' AS INT) AS rating
      FROM k LEFT JOIN d USING (address)),
g AS (SELECT search, count(*) AS listed, count(*) FILTER (WHERE captured) AS captured, count(*) FILTER (WHERE room_type = 'Entire home/apt') AS entire_homes,
             min(price) AS min_price, median(price) AS median_price, avg(price) AS avg_price, max(price) AS max_price, count(rating) AS rated,
             avg(rating) AS avg_satisfaction FROM f GROUP BY search)
SELECT s.search, s.pages, coalesce(listed, 0) AS listed, coalesce(captured, 0) AS captured, coalesce(entire_homes, 0) AS entire_homes,
  min_price, median_price, avg_price, max_price, coalesce(rated, 0) AS rated, avg_satisfaction
FROM (SELECT search, count(DISTINCT capture_id) AS pages FROM s GROUP BY search) AS s LEFT JOIN g USING (search)
