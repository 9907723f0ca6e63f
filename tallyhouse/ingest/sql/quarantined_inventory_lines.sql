-- uses: lines_by_header
SELECT line_id, file_date, line_text, reason FROM lines_by_header WHERE reason IS NOT NULL
