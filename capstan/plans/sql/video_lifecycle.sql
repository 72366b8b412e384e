-- Each live video from its first sighting to its replay, its removal and its files (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, captured_at, substr(body, 10) AS j FROM live_captures WHERE kind = 'live_map' ORDER BY capture_id, ingested_at),
s AS (SELECT captured_at, j, unnest(range(CAST(coalesce(json_array_length(j, '$.payload.streams'), 0) AS BIGINT))) AS pos FROM m WHERE json_valid(j)),
x AS (SELECT captured_at, json_extract(j, '$.payload.streams[' || pos || ']') AS e FROM s),
v AS (SELECT e->>'$.videoID' AS video_id, make_timestamp(min(TRY_CAST(e->>'$.startTime' AS BIGINT)) * 1000000) AS started_at,
             timezone('UTC', min(captured_at)) AS first_seen, timezone('UTC', max(captured_at)) AS last_seen, max(TRY_CAST(e->>'$.viewerCount' AS DOUBLE)) AS peak_viewers
      FROM x WHERE e->>'$.videoID' <> '' GROUP BY 1),
p AS (SELECT kind, video_id, captured_at AS tm, contains(body, 'This content is no longer available') AS gone,
             list_filter(string_split(regexp_replace(body, '["\\{}]', '', 'g'), ','), lambda x: length(x) - length(replace(x, ':', '')) = 1) AS t
      FROM live_captures WHERE kind IN ('video_detail', 'video_page') AND video_id IS NOT NULL),
o AS (SELECT *, [TRY_CAST(split_part(list_filter(t, lambda x: starts_with(x, k || ':'))[-1], ':', 2) AS BIGINT) FOR k IN ['viewCount', 'likecount', 'commentcount', 'sharecount']] AS n
      FROM p WHERE gone OR kind = 'video_page' OR len(list_filter(['isLiveVOD', 'video_id', 'permalink', 'ownerid', 'ownerName', 'servertime'],
        lambda k: len(list_filter(t, lambda x: starts_with(x, k || ':'))) > 0)) = 6),
r AS (SELECT video_id, bool_and(gone) AS removed FROM (SELECT * FROM o QUALIFY tm = max(tm) OVER (PARTITION BY video_id)) GROUP BY 1),
l AS (SELECT video_id, timezone('UTC', any_value(tm)) AS replay_at, max(n[1]) AS replay_views, max(n[2]) AS replay_likes, max(n[3]) AS replay_comments, max(n[4]) AS replay_shares
      FROM (SELECT * FROM o WHERE kind = 'video_page' AND NOT gone QUALIFY tm = max(tm) OVER (PARTITION BY video_id)) GROUP BY 1),
f AS (SELECT owner_key AS video_id, count(*) AS files, CAST(sum(length) AS BIGINT) AS file_bytes FROM media_files WHERE owner_kind = 'video' GROUP BY 1)
SELECT video_id, started_at, first_seen, last_seen, peak_viewers, replay_at, replay_views, replay_likes, replay_comments, replay_shares, removed,
  coalesce(files, 0) AS files, coalesce(file_bytes, 0) AS file_bytes
FROM v LEFT JOIN l USING (video_id) LEFT JOIN r USING (video_id) LEFT JOIN f USING (video_id)
