-- uses: weekly_fact
WITH totals AS (
    SELECT sold_yr_num, sold_wk_num, item_sk, i_product_name, sum(sum_amt_wk) AS amount,
        sum(sum_qty_wk)::BIGINT AS sum_qty_wk
    FROM weekly_fact LEFT JOIN item_dim ON item_sk = i_item_sk
    GROUP BY ALL
)
SELECT *, 'amount' AS measure, amount AS score FROM totals
UNION ALL
SELECT *, 'quantity', sum_qty_wk FROM totals
