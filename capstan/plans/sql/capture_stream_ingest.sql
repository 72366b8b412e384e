-- Ingest ledger: one row per capture (first delivery), its status and rows emitted (DuckDB).
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY ingested_at) AS rn FROM live_captures) WHERE rn = 1),
s AS (SELECT capture_id, kind, video_id, capture_date,
  CASE kind
    WHEN 'live_map' THEN CASE WHEN json_valid(substr(body, 10)) THEN 'ok' ELSE 'malformed' END
    WHEN 'viewers' THEN CASE WHEN NOT starts_with(body, 'for') THEN 'unavailable' WHEN json_valid(substr(body, 10)) THEN 'ok' ELSE 'malformed' END
    WHEN 'video_meta' THEN CASE WHEN json_valid(body) AND coalesce(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.video_id'), '') <> '' THEN 'ok' ELSE 'malformed' END
    WHEN 'video_detail' THEN CASE WHEN contains(body, 'This content is no longer available') THEN 'unavailable'
       WHEN (SELECT len([x FOR x IN t IF starts_with(x, 'isLiveVOD:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'video_id:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'permalink:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'ownerid:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'ownerName:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'servertime:')]) > 0 FROM (SELECT list_filter(string_split(regexp_replace(body, '["\\{}]', '', 'g'), ','), lambda x: length(x) - length(replace(x, ':', '')) = 1) AS t)) THEN 'ok' ELSE 'malformed' END
    WHEN 'video_page' THEN CASE WHEN contains(body, 'This content is no longer available') THEN 'unavailable' ELSE 'ok' END
  END AS status,
  CASE WHEN kind <> 'live_map' THEN 1
       WHEN NOT json_valid(substr(body, 10)) THEN 1
       ELSE coalesce(json_array_length(substr(body, 10), '$.payload.streams'), 0) END AS rows_emitted
  FROM f)
SELECT capture_id, kind, video_id, capture_date, status, CAST(rows_emitted AS BIGINT) AS rows_emitted FROM s
