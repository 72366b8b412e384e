-- Posts, likes, comments and views per account, each post as last captured (DuckDB).
WITH c AS (SELECT kind, captured_at, capture_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
           FROM profile_captures WHERE kind IN ('profile', 'timeline_page')),
l AS (SELECT captured_at, capture_id, CASE WHEN kind = 'profile' THEN json_extract(j, '$.user.media.nodes') ELSE json_extract(j, '$.media.nodes') END AS nodes FROM c),
n AS (SELECT captured_at, capture_id, unnest(range(CAST(coalesce(json_array_length(nodes), 0) AS BIGINT))) AS pos, nodes FROM l),
e AS (SELECT captured_at, capture_id, pos, json_extract(nodes, '$[' || pos || ']') AS e FROM n),
p AS (SELECT DISTINCT ON (e->>'$.code') e->>'$.code' AS code, e->>'$.owner.id' AS user_id, e FROM e
      WHERE e->>'$.code' IS NOT NULL AND e->>'$.owner.id' IS NOT NULL ORDER BY e->>'$.code', captured_at DESC, capture_id DESC, pos DESC),
t AS (SELECT code, user_id, coalesce(CAST(e->>'$.likes.count' AS BIGINT), 0) AS likes, coalesce(CAST(e->>'$.comments.count' AS BIGINT), 0) AS comments,
             coalesce(CAST(e->>'$.video_views' AS BIGINT), 0) AS views, e->>'$.is_video' = 'true' AS is_video,
             make_timestamp(CAST(e->>'$.date' AS BIGINT) * 1000000) AS tm FROM p)
SELECT user_id, count(*) AS posts, count(*) FILTER (WHERE is_video) AS videos, CAST(sum(likes) AS BIGINT) AS likes,
  CAST(sum(comments) AS BIGINT) AS comments, CAST(sum(views) AS BIGINT) AS video_views, min(tm) AS first_post_at, max(tm) AS last_post_at,
  (list(code ORDER BY likes DESC, code))[1] AS top_code, max(likes) AS top_likes
FROM t GROUP BY user_id
