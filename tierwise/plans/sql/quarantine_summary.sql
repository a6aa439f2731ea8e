-- uses: landing_lines
-- Rejected landing lines per file and reason.
WITH files AS (SELECT path, count(reason) > 10 AS failed FROM landing_lines GROUP BY path)
SELECT l.path, l.table_name, l.reason, count(*) AS lines, min(l.line_no) AS first_line_no, f.failed AS file_refused
FROM landing_lines l JOIN files f USING (path)
WHERE l.reason IS NOT NULL
GROUP BY l.path, l.table_name, l.reason, f.failed
