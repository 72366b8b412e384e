-- Media URL and stored file name per post (DuckDB).
WITH n AS (SELECT code, arg_max(user_id, (captured_at, capture_id)) AS user_id, arg_max(is_video, (captured_at, capture_id)) AS is_video,
   arg_max(video_url, (captured_at, capture_id)) AS video_url, arg_max(display_src, (captured_at, capture_id)) AS display_src
   FROM (SELECT DISTINCT ON (capture_id, captured_at) capture_id, timezone('UTC', captured_at) AS captured_at, kind, code, user_id, tracker,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN TRY_CAST(json_extract(body, '$.media.is_video') AS BOOLEAN) END AS is_video,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN body->>'$.media.video_url' END AS video_url,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN body->>'$.media.display_src' END AS display_src,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN 'ok' ELSE 'malformed' END AS status
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM profile_captures WHERE kind IN ('post', 'tracked_post'))) WHERE status='ok' AND kind='post' AND code IS NOT NULL GROUP BY 1)
SELECT code, user_id, is_video, CASE WHEN is_video THEN video_url ELSE display_src END AS media_url,
  CASE WHEN is_video THEN regexp_extract(video_url, '[^/]*$') ELSE split_part(regexp_extract(display_src, '[^/]*$'), '?', 1) END AS file_name FROM n
