-- Viewer-location lists typed (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, video_id, capture_date, captured_at, body FROM live_captures WHERE kind='viewers' ORDER BY capture_id, ingested_at),
p AS (SELECT *, starts_with(body, 'for') AS g, json_valid(substr(body, 10)) AS v FROM m),
q AS (SELECT *, CASE WHEN g AND v THEN CAST(substr(body, 10) AS JSON) END AS j FROM p)
SELECT capture_id, video_id, capture_date, timezone('UTC', captured_at) AS r_time, j->>'$.lid' AS lid,
  CASE WHEN j IS NULL THEN CAST([] AS VARCHAR[]) ELSE coalesce(CAST(json_extract(j, '$.payload.lat_longs[*]') AS VARCHAR[]), CAST([] AS VARCHAR[])) END AS lat_longs,
  CASE WHEN g AND v THEN coalesce(json_array_length(j, '$.payload.lat_longs'), 0) END AS interaction_count,
  CASE WHEN NOT g THEN 'unavailable' WHEN NOT v THEN 'malformed' ELSE 'ok' END AS status
FROM q
