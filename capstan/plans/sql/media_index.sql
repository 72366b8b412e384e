-- Stored media with whether a capture names the owner (DuckDB).
SELECT path, owner_kind, owner_key, file_name, length, timezone('UTC', modified_at) AS modified_at,
  CASE owner_kind WHEN 'video' THEN owner_key IN (SELECT video_id FROM live_captures WHERE video_id IS NOT NULL)
                  WHEN 'post' THEN owner_key IN (SELECT code FROM profile_captures WHERE code IS NOT NULL) ELSE false END AS owner_captured FROM media_files
