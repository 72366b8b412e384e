-- Post and tracked-post captures typed (DuckDB).
SELECT * FROM (SELECT DISTINCT ON (capture_id, captured_at) capture_id, timezone('UTC', captured_at) AS captured_at, kind, code, user_id, tracker,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN TRY_CAST(json_extract(body, '$.media.is_video') AS BOOLEAN) END AS is_video,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN body->>'$.media.video_url' END AS video_url,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN body->>'$.media.display_src' END AS display_src,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN 'ok' ELSE 'malformed' END AS status
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM profile_captures WHERE kind IN ('post', 'tracked_post')))
