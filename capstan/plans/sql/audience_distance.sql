-- Distance between viewers and the place a video is streamed from (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, captured_at, substr(body, 10) AS j FROM live_captures WHERE kind = 'live_map' ORDER BY capture_id, ingested_at),
s AS (SELECT capture_id, captured_at, j, unnest(range(CAST(coalesce(json_array_length(j, '$.payload.streams'), 0) AS BIGINT))) AS pos FROM m WHERE json_valid(j)),
x AS (SELECT capture_id, captured_at AS tm, pos, json_extract(j, '$.payload.streams[' || pos || ']') AS e FROM s),
w AS (SELECT capture_id, tm, pos, e->>'$.videoID' AS video_id, TRY_CAST(e->>'$.lat' AS DOUBLE) AS lat, TRY_CAST(e->>'$.long' AS DOUBLE) AS lon FROM x),
v AS (SELECT capture_id, body, min(captured_at) AS tm, min(video_id) AS video_id FROM live_captures
      WHERE kind = 'viewers' AND starts_with(body, 'for') AND json_valid(substr(body, 10)) AND video_id IS NOT NULL GROUP BY ALL),
q AS (SELECT v.video_id, v.capture_id, v.body, w.lat, w.lon FROM v JOIN w ON w.video_id = v.video_id AND w.tm <= v.tm AND w.lat IS NOT NULL AND w.lon IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY v.capture_id, v.body ORDER BY w.tm DESC, w.capture_id DESC, w.pos DESC) = 1),
l AS (SELECT video_id, capture_id, body, lat, lon, unnest(json_extract(substr(body, 10), '$.payload.lat_longs[*]')) AS e FROM q),
d AS (SELECT *, radians(lat) AS a, radians(CAST(e->>'$.lat' AS DOUBLE)) AS b, radians(CAST(e->>'$.long' AS DOUBLE) - lon) AS c FROM l
      WHERE json_type(e, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(e, '$.long') IN ('DOUBLE', 'BIGINT', 'UBIGINT')),
k AS (SELECT video_id, capture_id, body, 2 * 6371 * asin(sqrt(least(1.0, pow(sin((b - a) / 2), 2) + cos(a) * cos(b) * pow(sin(c / 2), 2)))) AS km FROM d)
SELECT video_id, count(DISTINCT (capture_id, body)) AS captures, count(*) AS locations, avg(km) AS avg_km, median(km) AS median_km, max(km) AS max_km
FROM k GROUP BY video_id
