-- Public accounts not yet visited, with their first hit (DuckDB).
WITH h AS (SELECT * FROM (
WITH s AS (SELECT DISTINCT ON (seed) * FROM profile_captures WHERE kind='user_search' AND seed IS NOT NULL ORDER BY seed, captured_at DESC, capture_id DESC),
u AS (SELECT seed, captured_at, CAST(body AS JSON) AS j, unnest(range(CAST(json_array_length(body, '$.users') AS BIGINT))) AS i FROM s WHERE json_valid(body))
SELECT seed, CAST(i + 1 AS INT) AS rank, j->>('$.users[' || i || '].user.pk') AS user_id, j->>('$.users[' || i || '].user.username') AS username,
  TRY_CAST(j->('$.users[' || i || '].user.is_private') AS BOOLEAN) AS is_private, captured_at
FROM u WHERE j->>('$.users[' || i || '].user.pk') IS NOT NULL
) WHERE is_private = false AND user_id NOT IN (SELECT user_id FROM visited_users)),
r AS (SELECT h.*, s.first_line FROM h LEFT JOIN (
SELECT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS seed, min(line_no) AS first_line, count(*) AS lines
FROM seed_lines WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> '' GROUP BY 1
) s USING (seed))
SELECT user_id, arg_min(seed, (first_line IS NULL, first_line, seed, rank)) AS seed, arg_min(rank, (first_line IS NULL, first_line, seed, rank)) AS rank,
  arg_min(username, (first_line IS NULL, first_line, seed, rank)) AS username FROM r GROUP BY 1
