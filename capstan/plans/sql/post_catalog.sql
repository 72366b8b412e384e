-- Account to post to stored media catalogue (DuckDB).
WITH a AS (SELECT DISTINCT user_id FROM (
WITH s AS (SELECT DISTINCT ON (seed) * FROM profile_captures WHERE kind='user_search' AND seed IS NOT NULL ORDER BY seed, captured_at DESC, capture_id DESC),
u AS (SELECT seed, captured_at, CAST(body AS JSON) AS j, unnest(range(CAST(json_array_length(body, '$.users') AS BIGINT))) AS i FROM s WHERE json_valid(body))
SELECT seed, CAST(i + 1 AS INT) AS rank, j->>('$.users[' || i || '].user.pk') AS user_id, j->>('$.users[' || i || '].user.username') AS username,
  TRY_CAST(j->('$.users[' || i || '].user.is_private') AS BOOLEAN) AS is_private, captured_at
FROM u WHERE j->>('$.users[' || i || '].user.pk') IS NOT NULL
)),
pr AS (SELECT DISTINCT user_id FROM (SELECT DISTINCT ON (capture_id, captured_at) capture_id, timezone('UTC', captured_at) AS captured_at,
   CASE WHEN kind='profile' AND valid THEN body->>'$.user.id' ELSE user_id END AS user_id,
   CASE WHEN kind='profile' THEN 0 ELSE page_no END AS page_no,
   CASE WHEN valid THEN TRY_CAST(json_extract_string(body, CASE WHEN kind='profile' THEN '$.user.media.count' ELSE '$.media.count' END) AS BIGINT) END AS media_count,
   CASE WHEN valid THEN json_extract_string(body, CASE WHEN kind='profile' THEN '$.user.media.page_info.end_cursor' ELSE '$.media.page_info.end_cursor' END) END AS end_cursor,
   CASE WHEN valid THEN TRY_CAST(json_extract(body, CASE WHEN kind='profile' THEN '$.user.media.page_info.has_next_page' ELSE '$.media.page_info.has_next_page' END) AS BOOLEAN) END AS has_next_page,
   CASE WHEN valid THEN coalesce(CASE WHEN kind='profile' THEN json_extract_string(body, '$.user.media.nodes[*].code') ELSE json_extract_string(body, '$.media.nodes[*].code') END, CAST([] AS VARCHAR[])) END AS codes,
   CASE WHEN valid THEN 'ok' ELSE 'malformed' END AS status
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM profile_captures WHERE kind IN ('profile', 'timeline_page'))) WHERE status='ok' AND page_no=0),
po AS (SELECT DISTINCT user_id, code FROM (SELECT DISTINCT ON (capture_id, captured_at) capture_id, timezone('UTC', captured_at) AS captured_at, kind, code, user_id, tracker,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN TRY_CAST(json_extract(body, '$.media.is_video') AS BOOLEAN) END AS is_video,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN body->>'$.media.video_url' END AS video_url,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN body->>'$.media.display_src' END AS display_src,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN 'ok' ELSE 'malformed' END AS status
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM profile_captures WHERE kind IN ('post', 'tracked_post'))) WHERE status='ok' AND kind='post' AND code IS NOT NULL),
mf AS (SELECT owner_key AS code, min(path) AS media_path FROM media_files WHERE owner_kind='post' GROUP BY 1)
SELECT a.user_id, a.user_id IN (SELECT user_id FROM pr) AS has_profile, po.code, pm.is_video, mf.media_path
FROM a LEFT JOIN po USING (user_id) LEFT JOIN (WITH n AS (SELECT code, arg_max(user_id, (captured_at, capture_id)) AS user_id, arg_max(is_video, (captured_at, capture_id)) AS is_video,
   arg_max(video_url, (captured_at, capture_id)) AS video_url, arg_max(display_src, (captured_at, capture_id)) AS display_src
   FROM (SELECT DISTINCT ON (capture_id, captured_at) capture_id, timezone('UTC', captured_at) AS captured_at, kind, code, user_id, tracker,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN TRY_CAST(json_extract(body, '$.media.is_video') AS BOOLEAN) END AS is_video,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN body->>'$.media.video_url' END AS video_url,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN body->>'$.media.display_src' END AS display_src,
   CASE WHEN valid AND json_type(body, '$.media') = 'OBJECT' THEN 'ok' ELSE 'malformed' END AS status
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM profile_captures WHERE kind IN ('post', 'tracked_post'))) WHERE status='ok' AND kind='post' AND code IS NOT NULL GROUP BY 1)
SELECT code, user_id, is_video, CASE WHEN is_video THEN video_url ELSE display_src END AS media_url,
  CASE WHEN is_video THEN regexp_extract(video_url, '[^/]*$') ELSE split_part(regexp_extract(display_src, '[^/]*$'), '?', 1) END AS file_name FROM n
) pm ON pm.code = po.code LEFT JOIN mf ON mf.code = po.code
