-- Newest player metadata per video (DuckDB).
SELECT video_id, arg_max(capture_id, (r_time, capture_id)) AS capture_id, max(r_time) AS r_time, arg_max({'x': is_live_stream}, (r_time, capture_id)).x AS is_live_stream, arg_max({'x': hd_src_no_ratelimit}, (r_time, capture_id)).x AS hd_src_no_ratelimit, arg_max({'x': hd_src}, (r_time, capture_id)).x AS hd_src, arg_max({'x': sd_src}, (r_time, capture_id)).x AS sd_src, count(*) AS versions FROM (
WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, capture_date, captured_at, CASE WHEN json_valid(body) THEN body END AS body FROM live_captures WHERE kind='video_meta' ORDER BY capture_id, ingested_at),
p AS (SELECT *, body IS NOT NULL AND coalesce(body->>'$.video_id', '') <> '' AS ok FROM m)
SELECT capture_id, capture_date, timezone('UTC', captured_at) AS r_time,
  CASE WHEN ok THEN body->>'$.video_id' END AS video_id,
  CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.is_hds') AS BOOLEAN) END AS is_hds,
  CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.is_live_stream') AS BOOLEAN) END AS is_live_stream,
  CASE WHEN ok THEN TRY_CAST(body->>'$.rotation' AS INT) END AS rotation,
  CASE WHEN ok THEN TRY_CAST(body->>'$.aspect_ratio' AS DOUBLE) END AS aspect_ratio,
  CASE WHEN ok THEN body->>'$.hd_src' END AS hd_src, CASE WHEN ok THEN body->>'$.sd_src' END AS sd_src,
  CASE WHEN ok THEN body->>'$.hd_src_no_ratelimit' END AS hd_src_no_ratelimit, CASE WHEN ok THEN body->>'$.stream_type' END AS stream_type,
  CASE WHEN ok THEN body->>'$.live_routing_token' END AS live_routing_token, CASE WHEN ok THEN body->>'$.projection' END AS projection,
  CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status
FROM p
) WHERE status='ok' GROUP BY 1
