-- Listed broadcasts with channel name and newest snapshot (DuckDB).
WITH names AS (SELECT channel_id, arg_max(name, (r_time, capture_id)) AS channel_name FROM
   (SELECT capture_id, channel_id, max(r_time) AS r_time, arg_max(name, pos) AS name FROM (
WITH m AS (SELECT DISTINCT ON (capture_id) * FROM channel_captures WHERE kind='channel_directory' ORDER BY capture_id, captured_at),
p AS (SELECT *, json_valid(body) AS ok FROM m),
e AS (SELECT capture_id, capture_date, captured_at, CAST(body AS JSON) AS j, unnest(range(CAST(json_array_length(body, '$.ChannelBroadcasts') AS BIGINT))) AS pos FROM p WHERE ok)
SELECT capture_id, CAST(pos AS INT) AS pos, capture_date, timezone('UTC', captured_at) AS r_time,
  j->>('$.ChannelBroadcasts[' || pos || '].Channel.CID') AS channel_id,
  j->>('$.ChannelBroadcasts[' || pos || '].Channel.Name') AS name,
  j->>('$.ChannelBroadcasts[' || pos || '].Channel.Slug') AS slug,
  CAST(j->>('$.ChannelBroadcasts[' || pos || '].Channel.NMember') AS BIGINT) AS n_member,
  CAST(coalesce(json_array_length(j, '$.ChannelBroadcasts[' || pos || '].Broadcasts'), 0) AS INT) AS broadcast_count,
  CASE WHEN j->>('$.ChannelBroadcasts[' || pos || '].Channel.CID') IS NULL THEN 'malformed' ELSE 'ok' END AS status
FROM e
UNION ALL SELECT capture_id, NULL, capture_date, timezone('UTC', captured_at), NULL, NULL, NULL, NULL, NULL, 'malformed' FROM p WHERE NOT ok
) WHERE status='ok' GROUP BY ALL) GROUP BY 1),
 snaps AS (SELECT broadcast_id, arg_max(state, (r_time, capture_id)) AS state, arg_max(n_watched, (r_time, capture_id)) AS n_watched, max(r_time) AS snapshot_at FROM (SELECT m.capture_id, m.capture_date, timezone('UTC', m.captured_at) AS r_time, m.channel_id,
  CASE WHEN body IS NOT NULL AND body->>'$.broadcast.id' IS NOT NULL THEN body->>'$.broadcast.id' ELSE m.broadcast_id END AS broadcast_id,
  CASE WHEN body IS NOT NULL AND body->>'$.broadcast.id' IS NOT NULL THEN 'ok' ELSE 'malformed' END AS status,
  CASE WHEN body IS NOT NULL THEN body->>'$.broadcast.state' END AS state,
  CASE WHEN valid THEN TRY_CAST(body->>'$.n_watching' AS BIGINT) END AS n_watching,
  CASE WHEN valid THEN TRY_CAST(body->>'$.n_watched' AS BIGINT) END AS n_watched,
  CASE WHEN valid THEN body->>'$.user.username' END AS username
  FROM (SELECT DISTINCT ON (capture_id) * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS valid FROM channel_captures WHERE kind='broadcast' ORDER BY capture_id, captured_at) m) WHERE status='ok' GROUP BY 1)
SELECT e.channel_id, e.broadcast_id, n.channel_name, s.state, s.n_watched, s.snapshot_at FROM (
WITH l AS (SELECT DISTINCT ON (capture_id) * FROM channel_captures WHERE kind='channel_broadcasts' AND channel_id IS NOT NULL ORDER BY capture_id, captured_at),
e AS (SELECT DISTINCT capture_id, channel_id, captured_at, CAST(body AS JSON)->>('$.Broadcasts[' || i || '].BID') AS broadcast_id
      FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.Broadcasts') AS BIGINT))) AS i FROM l WHERE json_valid(body)))
SELECT channel_id, broadcast_id, count(DISTINCT capture_id) AS polls, min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM e WHERE broadcast_id IS NOT NULL GROUP BY ALL
) e LEFT JOIN names n USING (channel_id) LEFT JOIN snaps s USING (broadcast_id)
