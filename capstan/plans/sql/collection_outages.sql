-- Times without live-map polls of a level, and the videos shown before and after (DuckDB).
WITH p AS (SELECT DISTINCT level, captured_at AS tm FROM live_captures WHERE kind = 'live_map' AND level IS NOT NULL),
g AS (SELECT level, lag(tm) OVER (PARTITION BY level ORDER BY tm) AS a, tm AS b FROM p),
o AS (SELECT * FROM g WHERE epoch_us(b) - epoch_us(a) > 2500000000),
m AS (SELECT level, captured_at AS tm, substr(body, 10) AS j FROM live_captures WHERE kind = 'live_map' AND level IS NOT NULL AND json_valid(substr(body, 10))),
s AS (SELECT level, tm, unnest(json_extract(j, '$.payload.streams[*]')) ->> '$.videoID' AS video_id FROM m),
v AS (SELECT level, video_id, min(tm) AS first, max(tm) AS last FROM s WHERE video_id <> '' GROUP BY ALL)
SELECT o.level, timezone('UTC', a) AS gap_start, timezone('UTC', b) AS gap_end, (epoch_us(b) - epoch_us(a)) // 1000000 AS gap_seconds, count(video_id) AS live_videos
FROM o LEFT JOIN v ON v.level = o.level AND first <= a AND last >= b GROUP BY ALL
