-- Best downloadable source per post-broadcast page (DuckDB).
SELECT * FROM (SELECT capture_id, video_id, r_time, coalesce(nullif(hd_src_no_ratelimit, ''), nullif(sd_src_no_ratelimit, ''), nullif(sd_src, '')) AS source_url,
   string_split(video_link, '/')[-2] || '.mp4' AS file_name FROM (
WITH m AS (SELECT DISTINCT ON (capture_id) * FROM live_captures WHERE kind='video_page' ORDER BY capture_id, ingested_at),
p AS (SELECT *, list_filter(string_split(regexp_replace(body, '["\\{}]', '', 'g'), ','), lambda x: length(x) - length(replace(x, ':', '')) = 1) AS t, CASE WHEN contains(body, 'This content is no longer available') THEN 'unavailable' ELSE 'ok' END AS status FROM m)
SELECT capture_id, video_id, capture_date, timezone('UTC', captured_at) AS r_time, url AS video_link,
  CASE WHEN status='ok' THEN split_part([x FOR x IN t IF starts_with(x, 'video_id:')][-1], ':', 2) END AS videoid,
  CASE WHEN status='ok' THEN CASE WHEN regexp_full_match(split_part([x FOR x IN t IF starts_with(x, 'commentcount:')][-1], ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part([x FOR x IN t IF starts_with(x, 'commentcount:')][-1], ':', 2) AS BIGINT) END END AS comment_count,
  CASE WHEN status='ok' THEN CASE WHEN regexp_full_match(split_part([x FOR x IN t IF starts_with(x, 'viewCount:')][-1], ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part([x FOR x IN t IF starts_with(x, 'viewCount:')][-1], ':', 2) AS BIGINT) END END AS view_count,
  CASE WHEN status='ok' THEN CASE WHEN regexp_full_match(split_part([x FOR x IN t IF starts_with(x, 'likecount:')][-1], ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part([x FOR x IN t IF starts_with(x, 'likecount:')][-1], ':', 2) AS BIGINT) END END AS like_count,
  CASE WHEN status='ok' THEN CASE WHEN regexp_full_match(split_part([x FOR x IN t IF starts_with(x, 'sharecount:')][-1], ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part([x FOR x IN t IF starts_with(x, 'sharecount:')][-1], ':', 2) AS BIGINT) END END AS share_count,
  CASE WHEN status='ok' THEN CASE split_part([x FOR x IN t IF starts_with(x, 'isPage:')][-1], ':', 2) WHEN 'true' THEN true WHEN 'false' THEN false END END AS is_page,
  CASE WHEN status='ok' THEN CASE split_part([x FOR x IN t IF starts_with(x, 'islivestreaming:')][-1], ':', 2) WHEN 'true' THEN true WHEN 'false' THEN false END END AS is_live_streaming,
  CASE WHEN status='ok' THEN CASE split_part([x FOR x IN t IF starts_with(x, 'isLiveVOD:')][-1], ':', 2) WHEN 'true' THEN true WHEN 'false' THEN false END END AS is_live_vod,
  CASE WHEN status='ok' THEN split_part([x FOR x IN t IF starts_with(x, 'ownerName:')][-1], ':', 2) END AS owner_name,
  CASE WHEN status='ok' THEN replace(regexp_extract_all(body, '"hd_src_no_ratelimit"\s*:\s*"((?:[^"\\]|\\.)*)"', 1)[-1], '\/', '/') END AS hd_src_no_ratelimit,
  CASE WHEN status='ok' THEN replace(regexp_extract_all(body, '"sd_src_no_ratelimit"\s*:\s*"((?:[^"\\]|\\.)*)"', 1)[-1], '\/', '/') END AS sd_src_no_ratelimit,
  CASE WHEN status='ok' THEN replace(regexp_extract_all(body, '"sd_src"\s*:\s*"((?:[^"\\]|\\.)*)"', 1)[-1], '\/', '/') END AS sd_src,
  CASE WHEN status='ok' THEN replace(regexp_extract_all(body, '"hd_src"\s*:\s*"((?:[^"\\]|\\.)*)"', 1)[-1], '\/', '/') END AS hd_src,
  CASE WHEN status='ok' THEN replace(regexp_extract_all(body, '"video_url"\s*:\s*"((?:[^"\\]|\\.)*)"', 1)[-1], '\/', '/') END AS video_url,
  status
FROM p
) WHERE status='ok')
