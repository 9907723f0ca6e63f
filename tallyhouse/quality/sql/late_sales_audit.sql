-- uses: usable_lines
WITH marks AS (
    SELECT loaded_at,
        max(max(sold_date_sk)) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM usable_lines
    GROUP BY loaded_at
)
SELECT sold_date_sk, count(*) AS n_lines, count(*) FILTER (sold_date_sk < mark) AS missed_lines,
    sum(quantity) FILTER (sold_date_sk < mark)::BIGINT AS missed_qty,
    sum(sales_amt) FILTER (sold_date_sk < mark)::DOUBLE AS missed_amt, max(mark - sold_date_sk) AS max_days_behind
FROM usable_lines JOIN marks USING (loaded_at)
GROUP BY ALL
HAVING missed_lines > 0
