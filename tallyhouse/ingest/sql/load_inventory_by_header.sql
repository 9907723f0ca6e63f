-- uses: lines_by_header
SELECT * EXCLUDE (line_text, reason) FROM lines_by_header WHERE reason IS NULL
