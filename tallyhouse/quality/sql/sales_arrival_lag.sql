-- uses: dated_lines
SELECT channel, days_late, count(*) AS n_lines, sum(sales_amt)::DOUBLE AS sum_amt, arrived_share
FROM (
    SELECT *, loaded_at::DATE - d_date AS days_late,
        cume_dist() OVER (PARTITION BY channel ORDER BY days_late) AS arrived_share
    FROM dated_lines
)
GROUP BY ALL
