-- Visited store merged with collected profiles (DuckDB).
WITH c AS (SELECT body->>'$.user.id' AS user_id, min(captured_at) AS t FROM profile_captures WHERE kind='profile' AND json_valid(body) AND body->>'$.user.id' IS NOT NULL GROUP BY 1),
s AS (SELECT user_id, min(added_at) AS added_at FROM visited_users GROUP BY 1)
SELECT coalesce(s.user_id, c.user_id) AS user_id, timezone('UTC', coalesce(s.added_at, c.t)) AS added_at, s.user_id IS NULL AS is_new
FROM c FULL JOIN s ON c.user_id = s.user_id
