-- Media rows as stored: bytes or path (DuckDB).
SELECT path, owner_kind, owner_key, file_name, length, CASE WHEN content IS NOT NULL AND length < 2147483648 THEN content END AS content,
  CASE WHEN content IS NOT NULL AND length < 2147483648 THEN 'bytes' ELSE 'path' END AS stored_as FROM media_files
