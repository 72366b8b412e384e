-- Timelines within the default budget (DuckDB).
SELECT * FROM (WITH w AS (SELECT n.*, b.extra FROM (SELECT user_id, page_no, arg_max(has_next_page, (captured_at, capture_id)) AS has_next_page, arg_max(codes, (captured_at, capture_id)) AS codes, arg_max(end_cursor, (captured_at, capture_id)) AS end_cursor FROM (SELECT DISTINCT ON (capture_id, captured_at) capture_id, timezone('UTC', captured_at) AS captured_at,
   CASE WHEN kind='profile' AND valid THEN body->>'$.user.id' ELSE user_id END AS user_id,
   CASE WHEN kind='profile' THEN 0 ELSE page_no END AS page_no,
   CASE WHEN valid THEN TRY_CAST(json_extract_string(body, CASE WHEN kind='profile' THEN '$.user.media.count' ELSE '$.media.count' END) AS BIGINT) END AS media_count,
   CASE WHEN valid THEN json_extract_string(body, CASE WHEN kind='profile' THEN '$.user.media.page_info.end_cursor' ELSE '$.media.page_info.end_cursor' END) END AS end_cursor,
   CASE WHEN valid THEN TRY_CAST(json_extract(body, CASE WHEN kind='profile' THEN '$.user.media.page_info.has_next_page' ELSE '$.media.page_info.has_next_page' END) AS BOOLEAN) END AS has_next_page,
   CASE WHEN valid THEN coalesce(CASE WHEN kind='profile' THEN json_extract_string(body, '$.user.media.nodes[*].code') ELSE json_extract_string(body, '$.media.nodes[*].code') END, CAST([] AS VARCHAR[])) END AS codes,
   CASE WHEN valid THEN 'ok' ELSE 'malformed' END AS status
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM profile_captures WHERE kind IN ('profile', 'timeline_page'))) WHERE status='ok' AND user_id IS NOT NULL GROUP BY ALL) n JOIN (SELECT user_id, CAST(ceil((CASE WHEN 100 > c THEN c ELSE 100 END) / 12.0) AS INT) AS extra FROM (SELECT user_id, arg_max(media_count, (captured_at, capture_id)) AS c FROM (SELECT DISTINCT ON (capture_id, captured_at) capture_id, timezone('UTC', captured_at) AS captured_at,
   CASE WHEN kind='profile' AND valid THEN body->>'$.user.id' ELSE user_id END AS user_id,
   CASE WHEN kind='profile' THEN 0 ELSE page_no END AS page_no,
   CASE WHEN valid THEN TRY_CAST(json_extract_string(body, CASE WHEN kind='profile' THEN '$.user.media.count' ELSE '$.media.count' END) AS BIGINT) END AS media_count,
   CASE WHEN valid THEN json_extract_string(body, CASE WHEN kind='profile' THEN '$.user.media.page_info.end_cursor' ELSE '$.media.page_info.end_cursor' END) END AS end_cursor,
   CASE WHEN valid THEN TRY_CAST(json_extract(body, CASE WHEN kind='profile' THEN '$.user.media.page_info.has_next_page' ELSE '$.media.page_info.has_next_page' END) AS BOOLEAN) END AS has_next_page,
   CASE WHEN valid THEN coalesce(CASE WHEN kind='profile' THEN json_extract_string(body, '$.user.media.nodes[*].code') ELSE json_extract_string(body, '$.media.nodes[*].code') END, CAST([] AS VARCHAR[])) END AS codes,
   CASE WHEN valid THEN 'ok' ELSE 'malformed' END AS status
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM profile_captures WHERE kind IN ('profile', 'timeline_page'))) WHERE status='ok' AND page_no=0 AND user_id IS NOT NULL GROUP BY 1)) b USING (user_id) WHERE page_no BETWEEN 0 AND b.extra),
f AS (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
   coalesce(bool_and(coalesce(has_next_page, false)) OVER (PARTITION BY user_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS more FROM w),
k AS (SELECT *, coalesce(sum(len(codes)) OVER (PARTITION BY user_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM f WHERE before = page_no AND more)
SELECT user_id, CAST(off + i - 1 AS INT) AS position, page_no, codes[i] AS code FROM (SELECT *, unnest(range(1, len(codes) + 1)) AS i FROM k))
