-- uses: dated_lines
WITH weeks AS (
    SELECT item_sk, yr_num, wk_num, sum(quantity)::BIGINT AS sum_qty FROM dated_lines GROUP BY ALL
), medians AS (
    SELECT item_sk, median(sum_qty::DOUBLE) AS median_qty FROM weeks GROUP BY ALL HAVING count(*) >= 12
), spreads AS (
    SELECT item_sk, median_qty, median(abs(sum_qty - median_qty)) AS mad
    FROM weeks JOIN medians USING (item_sk)
    GROUP BY ALL
    HAVING mad > 0
)
SELECT *, (sum_qty - median_qty) / mad AS score FROM weeks JOIN spreads USING (item_sk) WHERE abs(score) > 5
