-- Audience peak and final totals per broadcast (DuckDB).
SELECT broadcast_id, count(*) AS snapshots, min(r_time) AS first_at, max(r_time) AS last_at, max(n_watching) AS peak_watching,
  arg_max(n_watched, (r_time, capture_id)) AS final_watched, arg_max(state, (r_time, capture_id)) AS final_state FROM (SELECT m.capture_id, m.capture_date, timezone('UTC', m.captured_at) AS r_time, m.channel_id,
  CASE WHEN body IS NOT NULL AND body->>'$.broadcast.id' IS NOT NULL THEN body->>'$.broadcast.id' ELSE m.broadcast_id END AS broadcast_id,
  CASE WHEN body IS NOT NULL AND body->>'$.broadcast.id' IS NOT NULL THEN 'ok' ELSE 'malformed' END AS status,
  CASE WHEN body IS NOT NULL THEN body->>'$.broadcast.state' END AS state,
  CASE WHEN valid THEN TRY_CAST(body->>'$.n_watching' AS BIGINT) END AS n_watching,
  CASE WHEN valid THEN TRY_CAST(body->>'$.n_watched' AS BIGINT) END AS n_watched,
  CASE WHEN valid THEN body->>'$.user.username' END AS username
  FROM (SELECT DISTINCT ON (capture_id) * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM channel_captures WHERE kind='broadcast' ORDER BY capture_id, captured_at) m) WHERE status='ok' GROUP BY 1
