-- Broadcast-list polls, listed and newly listed broadcasts per day folder and channel (DuckDB).
WITH l AS (SELECT DISTINCT ON (capture_id) * FROM channel_captures
           WHERE kind = 'channel_broadcasts' AND channel_id IS NOT NULL AND json_valid(body) ORDER BY capture_id, captured_at),
e AS (SELECT capture_id, capture_date, channel_id,
             CAST(body AS JSON) ->> ('$.Broadcasts[' || i || '].BID') AS broadcast_id
      FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.Broadcasts'), 0) AS BIGINT))) AS i FROM l)),
polls AS (SELECT capture_date, channel_id, count(*) AS polls FROM l GROUP BY ALL),
f AS (SELECT channel_id, broadcast_id, min(capture_date) AS first_day FROM e WHERE broadcast_id IS NOT NULL GROUP BY ALL),
b AS (SELECT e.capture_date, e.channel_id, count(DISTINCT e.broadcast_id) AS broadcasts,
             count(DISTINCT CASE WHEN f.first_day = e.capture_date THEN e.broadcast_id END) AS new_broadcasts
      FROM e LEFT JOIN f USING (channel_id, broadcast_id) GROUP BY ALL)
SELECT p.capture_date, p.channel_id, p.polls, coalesce(b.broadcasts, 0) AS broadcasts, coalesce(b.new_broadcasts, 0) AS new_broadcasts
FROM polls p LEFT JOIN b USING (capture_date, channel_id)
