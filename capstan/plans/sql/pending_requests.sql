-- Request queue folded by normalised URL, captured URLs dropped (DuckDB).
WITH n AS (SELECT run_id, kind, queued_at,
   CASE WHEN contains(split_part(url, '#', 1), '?') THEN split_part(split_part(url, '#', 1), '?', 1) || '?' || array_to_string(list_sort(string_split(substr(split_part(url, '#', 1), strpos(split_part(url, '#', 1), '?') + 1), '&')), '&') ELSE split_part(url, '#', 1) END AS url FROM request_queue),
c AS (SELECT url FROM live_captures WHERE url IS NOT NULL UNION ALL SELECT url FROM listing_captures),
cn AS (SELECT DISTINCT CASE WHEN contains(split_part(url, '#', 1), '?') THEN split_part(split_part(url, '#', 1), '?', 1) || '?' || array_to_string(list_sort(string_split(substr(split_part(url, '#', 1), strpos(split_part(url, '#', 1), '?') + 1), '&')), '&') ELSE split_part(url, '#', 1) END AS url FROM c)
SELECT run_id, url, arg_min(kind, (queued_at, kind)) AS kind, timezone('UTC', min(queued_at)) AS queued_at, count(*) AS times_queued
FROM n WHERE url NOT IN (SELECT url FROM cn) GROUP BY run_id, url
