-- uses: landing_lines
-- Every rejected landing line with its reason.
SELECT path, line_no, line, reason FROM landing_lines WHERE reason IS NOT NULL
