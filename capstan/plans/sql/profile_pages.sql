-- Profile and timeline pages typed (DuckDB).
SELECT * FROM (SELECT DISTINCT ON (capture_id, captured_at) capture_id, timezone('UTC', captured_at) AS captured_at,
   CASE WHEN kind='profile' AND valid THEN body->>'$.user.id' ELSE user_id END AS user_id,
   CASE WHEN kind='profile' THEN 0 ELSE page_no END AS page_no,
   CASE WHEN valid THEN TRY_CAST(json_extract_string(body, CASE WHEN kind='profile' THEN '$.user.media.count' ELSE '$.media.count' END) AS BIGINT) END AS media_count,
   CASE WHEN valid THEN json_extract_string(body, CASE WHEN kind='profile' THEN '$.user.media.page_info.end_cursor' ELSE '$.media.page_info.end_cursor' END) END AS end_cursor,
   CASE WHEN valid THEN TRY_CAST(json_extract(body, CASE WHEN kind='profile' THEN '$.user.media.page_info.has_next_page' ELSE '$.media.page_info.has_next_page' END) AS BOOLEAN) END AS has_next_page,
   CASE WHEN valid THEN coalesce(CASE WHEN kind='profile' THEN json_extract_string(body, '$.user.media.nodes[*].code') ELSE json_extract_string(body, '$.media.nodes[*].code') END, CAST([] AS VARCHAR[])) END AS codes,
   CASE WHEN valid THEN 'ok' ELSE 'malformed' END AS status
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM profile_captures WHERE kind IN ('profile', 'timeline_page')))
