-- uses: lines_by_position
SELECT file_date, count(*) AS n_lines,
    count(*) FILTER (reason = 'bad_field_count') AS bad_field_count,
    count(*) FILTER (reason = 'missing_key') AS missing_key,
    count(*) FILTER (reason = 'bad_number') AS bad_number,
    count(*) FILTER (reason IS NULL AND inv_quantity_on_hand IS NULL) AS null_quantities,
    min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
    count(reason) = 0 AS accepted
FROM lines_by_position
GROUP BY file_date
