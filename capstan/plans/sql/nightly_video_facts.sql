-- Facts per day folder and video after all nightly loads (DuckDB).
WITH c AS (SELECT * EXCLUDE (ingested_at), min(ingested_at) AS came FROM live_captures WHERE kind IN ('live_map', 'video_detail', 'video_page') GROUP BY ALL),
m AS (SELECT DISTINCT ON (capture_id) capture_date, came, substr(body, 10) AS j FROM c WHERE kind = 'live_map' ORDER BY capture_id, came),
s AS (SELECT capture_date, came, j, unnest(range(CAST(coalesce(json_array_length(j, '$.payload.streams'), 0) AS BIGINT))) AS pos FROM m WHERE json_valid(j)),
x AS (SELECT capture_date, came, json_extract(j, '$.payload.streams[' || pos || ']') AS e FROM s),
p AS (SELECT kind, capture_date, video_id, came,
             list_filter(string_split(regexp_replace(body, '["\\{}]', '', 'g'), ','), lambda x: length(x) - length(replace(x, ':', '')) = 1) AS t
      FROM c WHERE kind <> 'live_map' AND NOT contains(body, 'This content is no longer available')),
o AS (SELECT *, [TRY_CAST(split_part(list_filter(t, lambda x: starts_with(x, k || ':'))[-1], ':', 2) AS BIGINT) FOR k IN ['likecount', 'commentcount', 'viewCount']] AS n
      FROM p WHERE kind = 'video_page' OR len(list_filter(['isLiveVOD', 'video_id', 'permalink', 'ownerid', 'ownerName', 'servertime'],
        lambda k: len(list_filter(t, lambda x: starts_with(x, k || ':'))) > 0)) = 6),
f AS (SELECT capture_date, e->>'$.videoID' AS video_id, came, 1 AS seen, TRY_CAST(e->>'$.viewerCount' AS DOUBLE) AS viewers, NULL AS likes, NULL AS comments, NULL AS views FROM x
      UNION ALL SELECT capture_date, video_id, came, 0, NULL, n[1], n[2], CASE WHEN kind = 'video_page' THEN n[3] END FROM o)
SELECT capture_date, video_id, CAST(sum(seen) AS BIGINT) AS sightings, max(viewers) AS peak_viewers, max(likes) AS likes, max(comments) AS comments,
  max(views) AS replay_views, CAST(timezone('UTC', min(came)) AS DATE) AS first_load, CAST(timezone('UTC', max(came)) AS DATE) AS last_load
FROM f WHERE video_id <> '' GROUP BY ALL
