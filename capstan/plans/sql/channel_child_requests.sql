-- Next channel work list (DuckDB).
WITH newest AS (SELECT capture_id FROM channel_captures WHERE kind='channel_directory' AND json_valid(body) ORDER BY captured_at DESC, capture_id DESC LIMIT 1)
SELECT DISTINCT 'channel_broadcasts' AS kind, channel_id, NULL AS broadcast_id FROM (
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
) WHERE status='ok' AND capture_id IN (SELECT capture_id FROM newest)
UNION ALL
SELECT 'broadcast', min(channel_id), broadcast_id FROM (
WITH l AS (SELECT DISTINCT ON (capture_id) * FROM channel_captures WHERE kind='channel_broadcasts' AND channel_id IS NOT NULL ORDER BY capture_id, captured_at),
e AS (SELECT DISTINCT capture_id, channel_id, captured_at, CAST(body AS JSON)->>('$.Broadcasts[' || i || '].BID') AS broadcast_id
      FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.Broadcasts') AS BIGINT))) AS i FROM l WHERE json_valid(body)))
SELECT channel_id, broadcast_id, count(DISTINCT capture_id) AS polls, min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM e WHERE broadcast_id IS NOT NULL GROUP BY ALL
) e WHERE broadcast_id NOT IN (SELECT broadcast_id FROM channel_captures WHERE kind='broadcast' AND broadcast_id IS NOT NULL) GROUP BY broadcast_id
