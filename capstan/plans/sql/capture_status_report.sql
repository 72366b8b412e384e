-- Parse outcomes per kind and day folder of the live archive (DuckDB).
WITH f AS (SELECT *, row_number() OVER (PARTITION BY kind, capture_date, capture_id ORDER BY ingested_at) AS rn, count(*) OVER (PARTITION BY kind, capture_date, capture_id) AS deliveries FROM live_captures),
s AS (SELECT kind, capture_date, capture_id, deliveries,
  CASE kind
    WHEN 'live_map' THEN CASE WHEN json_valid(substr(body, 10)) THEN 'ok' ELSE 'malformed' END
    WHEN 'viewers' THEN CASE WHEN NOT starts_with(body, 'for') THEN 'unavailable' WHEN json_valid(substr(body, 10)) THEN 'ok' ELSE 'malformed' END
    WHEN 'video_meta' THEN CASE WHEN json_valid(body) AND coalesce(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.video_id'), '') <> '' THEN 'ok' ELSE 'malformed' END
    WHEN 'video_detail' THEN CASE WHEN contains(body, 'This content is no longer available') THEN 'unavailable'
       WHEN (SELECT len([x FOR x IN t IF starts_with(x, 'isLiveVOD:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'video_id:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'permalink:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'ownerid:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'ownerName:')]) > 0 AND len([x FOR x IN t IF starts_with(x, 'servertime:')]) > 0 FROM (SELECT list_filter(string_split(regexp_replace(body, '["\\{}]', '', 'g'), ','), lambda x: length(x) - length(replace(x, ':', '')) = 1) AS t)) THEN 'ok' ELSE 'malformed' END
    WHEN 'video_page' THEN CASE WHEN contains(body, 'This content is no longer available') THEN 'unavailable' ELSE 'ok' END
  END AS status
  FROM f WHERE rn = 1)
SELECT kind, capture_date, count(*) AS captures, CAST(sum(deliveries) - count(*) AS BIGINT) AS redelivered,
  count(*) FILTER (WHERE status='ok') AS ok, count(*) FILTER (WHERE status='unavailable') AS unavailable,
  count(*) FILTER (WHERE status='malformed') AS malformed
FROM s GROUP BY ALL
