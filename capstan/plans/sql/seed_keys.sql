-- Clean distinct seeds of the seed file (DuckDB).
SELECT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS seed, min(line_no) AS first_line, count(*) AS lines
FROM seed_lines WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> '' GROUP BY 1
