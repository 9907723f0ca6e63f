-- uses: dated_lines, stock_counts
SELECT *
FROM (SELECT yr_num, wk_num, item_sk, warehouse_sk, sum(quantity)::BIGINT AS sum_qty_wk FROM dated_lines GROUP BY ALL)
JOIN (SELECT yr_num, wk_num, item_sk, warehouse_sk, arg_max(on_hand, d_date) AS on_hand FROM stock_counts GROUP BY ALL)
    USING (yr_num, wk_num, item_sk, warehouse_sk)
WHERE sum_qty_wk > 0 AND sum_qty_wk > 7 * on_hand::HUGEINT
