-- Captures of the seven day folders up to 2026-03-14 12:00 UTC (DuckDB).
SELECT capture_id, kind, url, timezone('UTC', captured_at) AS captured_at, capture_date, video_id, level, timezone('UTC', ingested_at) AS ingested_at, body
 FROM live_captures WHERE capture_date BETWEEN DATE '2026-03-08' AND DATE '2026-03-14' AND captured_at <= TIMESTAMPTZ '2026-03-14 12:00:00+00'
