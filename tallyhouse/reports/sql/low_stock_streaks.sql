-- uses: weekly_fact
WITH flagged AS (
    SELECT *, lag(sold_wk_sk) OVER (PARTITION BY item_sk, warehouse_sk ORDER BY sold_wk_sk) AS previous
    FROM weekly_fact
    WHERE low_stock_flg_wk AND warehouse_sk IS NOT NULL
), streaks AS (
    SELECT *, max(sold_wk_sk) FILTER (previous IS DISTINCT FROM sold_wk_sk - 7)
        OVER (PARTITION BY item_sk, warehouse_sk ORDER BY sold_wk_sk) AS first_wk_sk
    FROM flagged
)
SELECT item_sk, warehouse_sk, first_wk_sk, max(sold_wk_sk) AS last_wk_sk, count(*) AS n_weeks,
    sum(sum_qty_wk)::BIGINT AS total_qty
FROM streaks
GROUP BY ALL
HAVING n_weeks >= 2
