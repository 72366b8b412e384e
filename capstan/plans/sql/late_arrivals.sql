-- Delivery lateness per kind and day folder (DuckDB).
SELECT kind, capture_date, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 3600000000) AS late_rows,
  CAST(trunc(max(epoch_us(ingested_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM live_captures GROUP BY ALL
