-- uses: lines_by_position
SELECT file_date, IF(count(reason) = 0, 'loaded', 'rejected') AS status, count(*) AS n_lines, count(reason) AS bad_lines
FROM lines_by_position
GROUP BY file_date
