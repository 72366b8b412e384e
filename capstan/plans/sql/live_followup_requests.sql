-- Follow-up requests per stream sighting (DuckDB).
SELECT capture_id, pos, k AS kind, video_id, CASE WHEN k='viewers' THEN CAST(trunc(viewer_count) AS BIGINT) END AS viewer_count
 FROM (WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, capture_date, captured_at, substr(body, 10) AS j
           FROM live_captures WHERE kind = 'live_map' ORDER BY capture_id, ingested_at),
p AS (SELECT *, json_valid(j) AS ok FROM m),
s AS (SELECT capture_id, capture_date, captured_at, CAST(j AS JSON) AS j,
             unnest(range(CAST(coalesce(json_array_length(j, '$.payload.streams'), 0) AS BIGINT))) AS pos
      FROM p WHERE ok),
e AS (SELECT *, '$.payload.streams[' || pos || ']' AS sp FROM s)
SELECT capture_id, CAST(pos AS INT) AS pos, capture_date, timezone('UTC', captured_at) AS r_time,
  j ->> '$.lid' AS lid, TRY_CAST(j ->> '$.payload.level' AS INT) AS level,
  j ->> (sp || '.videoID') AS video_id,
  TRY_CAST(j ->> (sp || '.lat') AS DOUBLE) AS lat, TRY_CAST(j ->> (sp || '.long') AS DOUBLE) AS lon,
  j ->> (sp || '.name') AS name, TRY_CAST(j ->> (sp || '.startTime') AS BIGINT) AS start_time,
  TRY_CAST(j ->> (sp || '.viewerCount') AS DOUBLE) AS viewer_count,
  j ->> (sp || '.formattedCount') AS formatted_count, j ->> (sp || '.publisherCategory') AS publisher_category,
  TRY_CAST(j ->> (sp || '.width') AS INT) AS v_width, TRY_CAST(j ->> (sp || '.height') AS INT) AS v_height,
  j ->> (sp || '.message') AS message, j ->> (sp || '.url') AS u_profile,
  CASE WHEN j ->> (sp || '.videoID') IS NULL THEN 'malformed' ELSE 'ok' END AS status
FROM e
UNION ALL
SELECT capture_id, NULL, capture_date, timezone('UTC', captured_at), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'malformed'
FROM p WHERE NOT ok
), (SELECT unnest(['video_meta', 'video_detail', 'viewers']) AS k) WHERE status='ok' AND (k <> 'viewers' OR viewer_count > 10)
