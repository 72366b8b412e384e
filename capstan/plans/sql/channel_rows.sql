-- Directory entries typed, ISO times cut to microseconds (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) * FROM channel_captures WHERE kind='channel_directory' ORDER BY capture_id, captured_at),
p AS (SELECT *, json_valid(body) AS ok FROM m),
e AS (SELECT capture_id, capture_date, captured_at, CAST(body AS JSON) AS j,
             unnest(range(CAST(coalesce(json_array_length(body, '$.ChannelBroadcasts'), 0) AS BIGINT))) AS pos FROM p WHERE ok),
c AS (SELECT *, '$.ChannelBroadcasts[' || pos || ']' AS ep FROM e)
SELECT capture_id, CAST(pos AS INT) AS pos, capture_date, timezone('UTC', captured_at) AS r_time,
  j->>(ep || '.Channel.CID') AS channel_id, j->>(ep || '.Channel.Name') AS name, j->>(ep || '.Channel.Description') AS description,
  j->>(ep || '.Channel.Slug') AS slug, TRY_CAST(json_extract(j, ep || '.Channel.Featured') AS BOOLEAN) AS featured,
  TRY_CAST(j->>(ep || '.Channel.NLive') AS BIGINT) AS n_live, TRY_CAST(j->>(ep || '.Channel.NReplay') AS BIGINT) AS n_replay,
  TRY_CAST(j->>(ep || '.Channel.NMember') AS BIGINT) AS n_member, j->>(ep || '.Channel.OwnerId') AS owner_id,
  CASE WHEN NOT starts_with(j->>(ep || '.Channel.CreatedAt'), '0001-') THEN timezone('UTC', TRY_CAST(regexp_replace(j->>(ep || '.Channel.CreatedAt'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) END AS created_at, CASE WHEN NOT starts_with(j->>(ep || '.Channel.LastActivity'), '0001-') THEN timezone('UTC', TRY_CAST(regexp_replace(j->>(ep || '.Channel.LastActivity'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) END AS last_activity,
  CAST(coalesce(json_array_length(j, ep || '.Broadcasts'), 0) AS INT) AS broadcast_count,
  CASE WHEN j->>(ep || '.Channel.CID') IS NULL THEN 'malformed' ELSE 'ok' END AS status
FROM c
UNION ALL SELECT capture_id, NULL, capture_date, timezone('UTC', captured_at), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'malformed' FROM p WHERE NOT ok
