-- Engagement rows from video detail pages by the loose page rule (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) * FROM live_captures WHERE kind='video_detail' ORDER BY capture_id, ingested_at),
p AS (SELECT *, list_filter(string_split(regexp_replace(body, '["\\{}]', '', 'g'), ','), lambda x: length(x) - length(replace(x, ':', '')) = 1) AS t FROM m),
s AS (SELECT *, CASE WHEN contains(body, 'This content is no longer available') THEN 'unavailable' WHEN len([x FOR x IN t IF starts_with(x, 'isLiveVOD:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'video_id:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'permalink:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'ownerid:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'ownerName:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'servertime:')]) > 0 THEN 'ok' ELSE 'malformed' END AS status FROM p)
SELECT capture_id, video_id, capture_date, timezone('UTC', captured_at) AS r_time,
  CASE WHEN status='ok' THEN split_part([x FOR x IN t IF starts_with(x, 'video_id:')][-1], ':', 2) END AS videoid,
  CASE WHEN status='ok' THEN split_part([x FOR x IN t IF starts_with(x, 'permalink:')][-1], ':', 2) END AS video_link,
  CASE WHEN status='ok' THEN split_part([x FOR x IN t IF starts_with(x, 'ownerid:')][-1], ':', 2) END AS owner_id,
  CASE WHEN status='ok' THEN split_part([x FOR x IN t IF starts_with(x, 'ownerName:')][-1], ':', 2) END AS owner_name,
  CASE WHEN status='ok' THEN CASE WHEN regexp_full_match(split_part([x FOR x IN t IF starts_with(x, 'servertime:')][-1], ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part([x FOR x IN t IF starts_with(x, 'servertime:')][-1], ':', 2) AS BIGINT) END END AS server_time,
  CASE WHEN status='ok' THEN CASE split_part([x FOR x IN t IF starts_with(x, 'isLiveVOD:')][-1], ':', 2) WHEN 'true' THEN true WHEN 'false' THEN false END END AS is_live_vod,
  CASE WHEN status='ok' THEN CASE split_part([x FOR x IN t IF starts_with(x, 'islivestreaming:')][-1], ':', 2) WHEN 'true' THEN true WHEN 'false' THEN false END END AS is_live_streaming,
  CASE WHEN status='ok' THEN CASE split_part([x FOR x IN t IF starts_with(x, 'isPage:')][-1], ':', 2) WHEN 'true' THEN true WHEN 'false' THEN false END END AS is_page,
  CASE WHEN status='ok' THEN split_part([x FOR x IN t IF starts_with(x, 'source:')][-1], ':', 2) END AS source,
  CASE WHEN status='ok' THEN split_part([x FOR x IN t IF starts_with(x, 'location:')][-1], ':', 2) END AS location,
  CASE WHEN status='ok' THEN split_part([x FOR x IN t IF starts_with(x, 'fluentContentToken:')][-1], ':', 2) END AS post_id,
  CASE WHEN status='ok' THEN CASE WHEN regexp_full_match(split_part([x FOR x IN t IF starts_with(x, 'commentcount:')][-1], ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part([x FOR x IN t IF starts_with(x, 'commentcount:')][-1], ':', 2) AS BIGINT) END END AS comment_count,
  CASE WHEN status='ok' THEN CASE WHEN regexp_full_match(split_part([x FOR x IN t IF starts_with(x, 'likecount:')][-1], ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part([x FOR x IN t IF starts_with(x, 'likecount:')][-1], ':', 2) AS BIGINT) END END AS like_count,
  CASE WHEN status='ok' THEN CASE WHEN regexp_full_match(split_part([x FOR x IN t IF starts_with(x, 'sharecount:')][-1], ':', 2), '[+-]?[0-9]+') THEN TRY_CAST(split_part([x FOR x IN t IF starts_with(x, 'sharecount:')][-1], ':', 2) AS BIGINT) END END AS share_count,
  status
FROM s
