-- Videos sighted on the live map per day folder (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, capture_date, captured_at, substr(body, 10) AS j
           FROM live_captures WHERE kind = 'live_map' ORDER BY capture_id, ingested_at),
s AS (SELECT capture_date, captured_at, CAST(j AS JSON) AS j,
             unnest(range(CAST(coalesce(json_array_length(j, '$.payload.streams'), 0) AS BIGINT))) AS pos
      FROM m WHERE json_valid(j)),
v AS (SELECT capture_date, captured_at, j ->> ('$.payload.streams[' || pos || '].videoID') AS video_id FROM s)
SELECT capture_date, video_id, count(*) AS sightings, timezone('UTC', min(captured_at)) AS first_seen,
  timezone('UTC', max(captured_at)) AS last_seen
FROM v WHERE video_id IS NOT NULL AND video_id <> '' GROUP BY ALL
