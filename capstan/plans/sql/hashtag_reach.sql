-- Hashtags of live videos and posts, with viewers and likes (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, substr(body, 10) AS j FROM live_captures WHERE kind = 'live_map' ORDER BY capture_id, ingested_at),
s AS (SELECT unnest(json_extract(j, '$.payload.streams[*]')) AS e FROM m WHERE json_valid(j)),
v AS (SELECT e->>'$.videoID' AS video_id, e->>'$.message' AS message, TRY_CAST(e->>'$.viewerCount' AS DOUBLE) AS n FROM s WHERE e->>'$.videoID' <> ''),
a AS (SELECT video_id, coalesce(max(n), 0) AS viewers FROM v GROUP BY 1),
t AS (SELECT DISTINCT video_id, lower(unnest(regexp_extract_all(message, '#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS tag FROM v),
c AS (SELECT captured_at, capture_id, CASE WHEN kind = 'profile' THEN json_extract(body, '$.user.media.nodes[*]') ELSE json_extract(body, '$.media.nodes[*]') END AS nodes
      FROM profile_captures WHERE kind IN ('profile', 'timeline_page') AND json_valid(body)),
n AS (SELECT captured_at, capture_id, unnest(nodes) AS e, generate_subscripts(nodes, 1) AS pos FROM c),
p AS (SELECT DISTINCT ON (e->>'$.code') e->>'$.code' AS code, e->>'$.caption' AS caption, coalesce(CAST(e->>'$.likes.count' AS BIGINT), 0) AS likes FROM n
      WHERE e->>'$.code' IS NOT NULL AND e->>'$.owner.id' IS NOT NULL ORDER BY e->>'$.code', captured_at DESC, capture_id DESC, pos DESC),
q AS (SELECT DISTINCT code, likes, lower(unnest(regexp_extract_all(caption, '#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS tag FROM p),
u AS (SELECT tag, viewers, NULL AS likes FROM t JOIN a USING (video_id) UNION ALL SELECT tag, NULL, likes FROM q)
SELECT tag, count(viewers) AS videos, coalesce(sum(viewers), 0) AS viewers, count(likes) AS posts, CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes
FROM u WHERE regexp_matches(tag, '[\p{L}\p{Nd}]') GROUP BY 1
