-- uses: daily_demand, stock_counts
WITH counted AS (
    SELECT item_sk, warehouse_sk, week_start, arg_max(on_hand, d_date) AS on_hand FROM stock_counts GROUP BY ALL
)
SELECT item_sk, warehouse_sk, week_start, on_hand,
    coalesce(sum(qty) FILTER (sold_date BETWEEN week_start - 21 AND week_start + 6), 0)::BIGINT AS qty_4wk,
    CASE WHEN qty_4wk > 0 THEN 4 * on_hand::DOUBLE / qty_4wk END AS wks_sply_4wk
FROM counted LEFT JOIN daily_demand USING (item_sk, warehouse_sk)
GROUP BY item_sk, warehouse_sk, week_start, on_hand
