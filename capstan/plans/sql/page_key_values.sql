-- Key/value pairs of video pages by the loose page rule (DuckDB).
WITH m AS (SELECT DISTINCT ON (capture_id) capture_id, body FROM live_captures
           WHERE kind IN ('video_detail', 'video_page') ORDER BY capture_id, ingested_at),
t AS (SELECT capture_id, unnest(string_split(regexp_replace(body, '["\\{}]', '', 'g'), ',')) AS tok,
             generate_subscripts(string_split(regexp_replace(body, '["\\{}]', '', 'g'), ','), 1) AS i FROM m),
k AS (SELECT capture_id, split_part(tok, ':', 1) AS key, split_part(tok, ':', 2) AS value, i
      FROM t WHERE length(tok) - length(replace(tok, ':', '')) = 1)
SELECT capture_id, key, arg_max(value, i) AS value FROM k GROUP BY capture_id, key
