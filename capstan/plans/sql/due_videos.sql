-- Videos due for another look, computed straight from live_captures (DuckDB).
-- Window: the seven day folders up to 2026-03-14 12:00 UTC; cooldown 900 s.
WITH recent AS (
    SELECT * FROM live_captures
    WHERE capture_date BETWEEN DATE '2026-03-08' AND DATE '2026-03-14'
      AND captured_at <= TIMESTAMPTZ '2026-03-14 12:00:00+00'
),
maps AS (
    SELECT capture_date, CAST(substr(body, 10) AS JSON) AS j
    FROM recent WHERE kind = 'live_map' AND json_valid(substr(body, 10))
),
sighted AS (
    SELECT DISTINCT capture_date, s ->> 'videoID' AS video_id
    FROM maps, unnest(CAST(j -> '$.payload.streams' AS JSON[])) AS u(s)
    WHERE s ->> 'videoID' IS NOT NULL AND s ->> 'videoID' <> ''
),
pages AS (
    SELECT kind, capture_id, capture_date, video_id, captured_at, url,
           contains(body, 'This content is no longer available') AS tomb,
           list_filter(string_split(regexp_replace(body, '["\\{}]', '', 'g'), ','),
                       lambda x: length(x) - length(replace(x, ':', '')) = 1) AS t
    FROM recent WHERE kind IN ('video_detail', 'video_page') AND video_id IS NOT NULL
),
pairs AS (
    SELECT *,
        [x FOR x IN t IF starts_with(x, 'islivestreaming:')][-1] AS p_live,
        [x FOR x IN t IF starts_with(x, 'permalink:')][-1] AS p_link,
        [x FOR x IN t IF starts_with(x, 'location:')][-1] AS p_loc,
        [x FOR x IN t IF starts_with(x, 'video_id:')][-1] AS p_vid,
        [x FOR x IN t IF starts_with(x, 'ownerid:')][-1] AS p_oid,
        [x FOR x IN t IF starts_with(x, 'ownerName:')][-1] AS p_oname,
        [x FOR x IN t IF starts_with(x, 'source:')][-1] AS p_src,
        [x FOR x IN t IF starts_with(x, 'fluentContentToken:')][-1] AS p_post,
        len([x FOR x IN t IF starts_with(x, 'isLiveVOD:')]) > 0
          AND len([x FOR x IN t IF starts_with(x, 'video_id:')]) > 0
          AND len([x FOR x IN t IF starts_with(x, 'permalink:')]) > 0
          AND len([x FOR x IN t IF starts_with(x, 'ownerid:')]) > 0
          AND len([x FOR x IN t IF starts_with(x, 'ownerName:')]) > 0
          AND len([x FOR x IN t IF starts_with(x, 'servertime:')]) > 0 AS has_required
    FROM pages
),
eng AS (
    SELECT capture_id, capture_date, video_id, captured_at,
        (NOT tomb AND has_required) AS ok,
        CASE WHEN NOT tomb AND has_required THEN
            CASE split_part(p_live, ':', 2) WHEN 'true' THEN true WHEN 'false' THEN false END END AS live_flag,
        split_part(p_link, ':', 2) AS link,
        split_part(p_loc, ':', 2) AS loc,
        [split_part(p_vid, ':', 2), split_part(p_link, ':', 2), split_part(p_oid, ':', 2),
         split_part(p_oname, ':', 2), split_part(p_src, ':', 2), split_part(p_loc, ':', 2),
         split_part(p_post, ':', 2)] AS texts,
        [p_vid, p_link, p_oid, p_oname, p_src, p_loc, p_post] AS raw
    FROM pairs WHERE kind = 'video_detail'
),
eng_state AS (
    SELECT capture_date, video_id,
        max(captured_at) AS last_at,
        bool_or(coalesce(live_flag, true)) AS any_live,
        arg_min(link, (captured_at, capture_id)) FILTER (
            WHERE ok AND p_loc_ok AND no_empty AND capture_id <> '' AND video_id <> '') AS first_link
    FROM (
        SELECT *, raw[6] IS NOT NULL AS p_loc_ok,
               NOT list_bool_or([raw[i] IS NOT NULL AND texts[i] = '' FOR i IN range(1, 8)]) AS no_empty
        FROM eng
    )
    GROUP BY capture_date, video_id
),
pb_state AS (
    SELECT capture_date, video_id, max(captured_at) AS last_at,
        arg_min(url, (captured_at, capture_id)) FILTER (WHERE url IS NOT NULL AND url <> '') AS first_link
    FROM pairs WHERE kind = 'video_page'
    GROUP BY capture_date, video_id
),
state AS (
    SELECT s.capture_date, s.video_id,
        CASE WHEN p.last_at IS NOT NULL THEN CAST(floor(epoch(p.last_at)) AS BIGINT)
             WHEN e.last_at IS NOT NULL AND NOT e.any_live THEN CAST(floor(epoch(e.last_at)) AS BIGINT)
             ELSE 0 END AS last_check,
        CASE WHEN p.last_at IS NOT NULL THEN 'post_broadcast'
             WHEN e.last_at IS NOT NULL AND NOT e.any_live THEN 'engagement'
             ELSE 'none' END AS check_source,
        coalesce(p.first_link, e.first_link) AS video_link
    FROM sighted s
    LEFT JOIN pb_state p USING (capture_date, video_id)
    LEFT JOIN eng_state e USING (capture_date, video_id)
)
SELECT capture_date, video_id, last_check, check_source,
    CASE WHEN contains(video_link, 'https:') THEN video_link
         ELSE 'https://www.social.example' || video_link END AS page_url
FROM state
WHERE video_link IS NOT NULL
  AND CAST(epoch(TIMESTAMPTZ '2026-03-14 12:00:00+00') AS BIGINT) - last_check >= 900
