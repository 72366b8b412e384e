-- Search hits of public accounts (DuckDB).
SELECT seed, rank, user_id, username FROM (WITH s AS (SELECT DISTINCT ON (seed) * FROM profile_captures WHERE kind='user_search' AND seed IS NOT NULL ORDER BY seed, captured_at DESC, capture_id DESC),
u AS (SELECT seed, captured_at, CAST(body AS JSON) AS j, unnest(range(CAST(json_array_length(body, '$.users') AS BIGINT))) AS i FROM s WHERE json_valid(body))
SELECT seed, CAST(i + 1 AS INT) AS rank, j->>('$.users[' || i || '].user.pk') AS user_id, j->>('$.users[' || i || '].user.username') AS username,
  TRY_CAST(j->('$.users[' || i || '].user.is_private') AS BOOLEAN) AS is_private, timezone('UTC', captured_at) AS captured_at
FROM u WHERE j->>('$.users[' || i || '].user.pk') IS NOT NULL
) WHERE is_private = false
