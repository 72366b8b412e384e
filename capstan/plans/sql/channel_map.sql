-- Channel id to name per directory poll, last entry wins (DuckDB).
SELECT capture_id, channel_id, arg_max(name, pos) AS name FROM (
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
) WHERE status='ok' GROUP BY ALL
