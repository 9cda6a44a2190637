-- Lines of each landed file's earliest delivery, one row per file and line number.
SELECT DISTINCT ON (l.file_name, l.line_no) l.file_name, l.line_no, l.line, l.received_at
FROM sales_extract_lines l
JOIN (SELECT file_name, min(received_at) AS first_at FROM sales_extract_lines GROUP BY file_name) f
  ON f.file_name = l.file_name AND f.first_at = l.received_at
