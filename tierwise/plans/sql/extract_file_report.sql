-- uses: landing_lines
-- Per landing file: data lines, rows loaded, rejected lines and refusal.
SELECT path, any_value(table_name) AS table_name, count(*) FILTER (WHERE is_data) AS data_lines,
    CASE WHEN count(reason) > 10 THEN 0 ELSE count(*) FILTER (WHERE is_data) - count(reason) END AS rows_loaded,
    count(reason) AS rows_rejected, count(reason) > 10 AS failed
FROM landing_lines GROUP BY path
