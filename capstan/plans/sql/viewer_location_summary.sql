-- Viewer-list captures and viewer locations per day folder and video (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, video_id, capture_date, captured_at, body FROM live_captures
           WHERE kind = 'viewers' ORDER BY capture_id, ingested_at),
p AS (SELECT *, starts_with(body, 'for') AS g, json_valid(substr(body, 10)) AS v FROM m),
q AS (SELECT *, CASE WHEN NOT g THEN 'unavailable' WHEN NOT v THEN 'malformed' ELSE 'ok' END AS status,
             CASE WHEN g AND v THEN coalesce(json_array_length(substr(body, 10), '$.payload.lat_longs'), 0) END AS n FROM p)
SELECT capture_date, video_id, count(*) AS captures, count(*) FILTER (WHERE status = 'ok') AS ok_captures,
  count(*) FILTER (WHERE status = 'unavailable') AS unavailable, count(*) FILTER (WHERE status = 'malformed') AS malformed,
  CAST(coalesce(sum(n) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS locations,
  max(n) FILTER (WHERE status = 'ok') AS max_locations,
  timezone('UTC', min(captured_at)) AS first_at, timezone('UTC', max(captured_at)) AS last_at
FROM q WHERE video_id IS NOT NULL GROUP BY ALL
