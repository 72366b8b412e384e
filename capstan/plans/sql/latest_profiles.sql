-- Newest profile document per account (DuckDB).
WITH p AS (SELECT DISTINCT capture_id, captured_at, CAST(body AS JSON) AS j FROM profile_captures WHERE kind='profile' AND json_valid(body)),
q AS (SELECT capture_id, captured_at, j->>'$.user.id' AS user_id, j->>'$.user.username' AS username, CAST(j->>'$.user.media.count' AS BIGINT) AS media_count FROM p WHERE j->>'$.user.id' IS NOT NULL)
SELECT user_id, arg_max(capture_id, (captured_at, capture_id)) AS capture_id, timezone('UTC', max(captured_at)) AS captured_at,
  arg_max(username, (captured_at, capture_id)) AS username, arg_max(media_count, (captured_at, capture_id)) AS media_count, count(*) AS versions
FROM q GROUP BY user_id
