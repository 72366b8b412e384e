-- Each broadcast's snapshots in time order with the growth of total viewers (DuckDB).
WITH s AS (
WITH m AS (SELECT DISTINCT ON (capture_id) * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM channel_captures WHERE kind='broadcast' ORDER BY capture_id, captured_at),
p AS (SELECT *, body IS NOT NULL AND body->>'$.broadcast.id' IS NOT NULL AS ok FROM m)
SELECT capture_id, capture_date, timezone('UTC', captured_at) AS r_time, channel_id,
  CASE WHEN ok THEN body->>'$.broadcast.id' ELSE broadcast_id END AS broadcast_id,
  CASE WHEN ok THEN body->>'$.user.id' END AS user_id, CASE WHEN ok THEN body->>'$.user.username' END AS username,
  CASE WHEN ok THEN body->>'$.broadcast.state' END AS state, CASE WHEN ok THEN body->>'$.broadcast.status' END AS broadcast_status,
  CASE WHEN ok THEN body->>'$.broadcast.language' END AS language,
  CASE WHEN ok THEN CASE WHEN NOT starts_with(body->>'$.broadcast.start', '0001-') THEN timezone('UTC', TRY_CAST(regexp_replace(body->>'$.broadcast.start', '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) END END AS start_at, CASE WHEN ok THEN CASE WHEN NOT starts_with(body->>'$.broadcast.ping', '0001-') THEN timezone('UTC', TRY_CAST(regexp_replace(body->>'$.broadcast.ping', '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) END END AS ping_at,
  CASE WHEN ok THEN TRY_CAST(body->>'$.n_watching' AS BIGINT) END AS n_watching, CASE WHEN ok THEN TRY_CAST(body->>'$.n_watched' AS BIGINT) END AS n_watched,
  CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status
FROM p
)
SELECT broadcast_id,
  CAST(row_number() OVER w - 1 AS INT) AS position, r_time, capture_id, n_watching, n_watched,
  n_watched - lag(n_watched) OVER w AS watched_gain
FROM s WHERE status = 'ok'
WINDOW w AS (PARTITION BY broadcast_id ORDER BY r_time, capture_id)
