-- Live-map polls per day folder and level (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, capture_date, level, substr(body, 10) AS j FROM live_captures WHERE kind='live_map' ORDER BY capture_id, ingested_at),
p AS (SELECT *, json_valid(j) AS ok, CASE WHEN json_valid(j) THEN coalesce(json_array_length(j, '$.payload.streams'), 0) ELSE 0 END AS n FROM m),
v AS (SELECT capture_date, level, count(DISTINCT vid) AS distinct_videos FROM (SELECT capture_date, level, unnest(json_extract_string(j, '$.payload.streams[*].videoID')) AS vid FROM p WHERE ok) WHERE vid <> '' GROUP BY ALL)
SELECT p.capture_date, p.level, count(*) AS polls, count(*) FILTER (WHERE NOT ok) AS broken_polls, count(*) FILTER (WHERE ok AND n = 0) AS empty_polls,
  CAST(sum(n) AS BIGINT) AS streams, coalesce(max(v.distinct_videos), 0) AS distinct_videos, CAST(coalesce(max(n) FILTER (WHERE ok), 0) AS INT) AS max_streams
FROM p LEFT JOIN v ON p.capture_date = v.capture_date AND p.level IS NOT DISTINCT FROM v.level GROUP BY p.capture_date, p.level
