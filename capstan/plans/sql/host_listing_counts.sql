-- Listings and price range per host in the feed (DuckDB).
SELECT host_id, count(DISTINCT hosting_id) AS listings, count(DISTINCT hosting_id) FILTER (WHERE room_type = 'Entire home/apt') AS entire_homes,
  min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price FROM (SELECT instant_book, satisfaction_guest, rating_checkin, bed_type, person_capacity, accuracy_rating, rating_communication, room_type, hosting_id, url,
   CASE WHEN amenities IS NOT NULL THEN '[' || array_to_string(amenities, ', ') || ']' END AS amenities, rev_count, cancel_policy, rating_cleanliness,
   nightly_price, host_id, response_rate, price, response_time
 FROM (SELECT DISTINCT ON (url) * FROM (WITH p AS (SELECT DISTINCT ON (capture_id) capture_id, url, captured_at, body FROM listing_captures WHERE kind='listing' ORDER BY capture_id, captured_at),
m AS (SELECT *, regexp_matches(body, '<meta id="_bootstrap-room_options"') AS found,
   replace(replace(replace(replace(replace(regexp_extract(body, '<meta id="_bootstrap-room_options" content="([^"]*)"', 1), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&') AS c FROM p),
j AS (SELECT *, CASE WHEN found AND json_valid(c) THEN CAST(c AS JSON) END AS j, CASE WHEN NOT found THEN 'unavailable' WHEN json_valid(c) THEN 'ok' ELSE 'malformed' END AS status FROM m)
SELECT capture_id, url, timezone('UTC', captured_at) AS captured_at, j->>'$.airEventData.hosting_id' AS hosting_id, j->>'$.hostId' AS host_id,
  j->>'$.nightly_price' AS nightly_price, j->>'$.airEventData.room_type' AS room_type, j->>'$.airEventData.bed_type' AS bed_type,
  TRY_CAST(j->>'$.airEventData.person_capacity' AS INT) AS person_capacity, TRY_CAST(j->>'$.airEventData.price' AS DOUBLE) AS price,
  CAST(json_extract(j, '$.airEventData.amenities') AS INT[]) AS amenities,
  TRY_CAST(j->>'$.airEventData.cancel_policy' AS INT) AS cancel_policy, TRY_CAST(j->>'$.airEventData.visible_review_count' AS BIGINT) AS rev_count,
  TRY_CAST(j->>'$.airEventData.accuracy_rating' AS INT) AS accuracy_rating, TRY_CAST(j->>'$.airEventData.communication_rating' AS INT) AS rating_communication,
  TRY_CAST(j->>'$.airEventData.cleanliness_rating' AS INT) AS rating_cleanliness, TRY_CAST(j->>'$.airEventData.checkin_rating' AS INT) AS rating_checkin,
  TRY_CAST(j->>'$.airEventData.guest_satisfaction_overall' AS INT) AS satisfaction_guest,
  TRY_CAST(json_extract(j, '$.airEventData.instant_book_possible') AS BOOLEAN) AS instant_book,
  TRY_CAST(j->>'$.airEventData.response_time_shown' AS DOUBLE) AS response_time, CAST(NULL AS VARCHAR) AS response_rate, status
FROM j
) ORDER BY url, captured_at DESC, capture_id DESC)) WHERE hosting_id IS NOT NULL AND host_id IS NOT NULL GROUP BY 1
