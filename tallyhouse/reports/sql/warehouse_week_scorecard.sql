-- uses: weekly_fact
SELECT sold_yr_num, sold_wk_num, warehouse_sk, w_warehouse_name, count(*) AS n_items,
    sum(sum_qty_wk)::BIGINT AS total_qty, sum(sum_amt_wk)::DOUBLE AS total_amt,
    sum(sum_profit_wk)::DOUBLE AS total_profit, sum(inv_qty_wk)::BIGINT AS total_on_hand,
    count(*) FILTER (low_stock_flg_wk) AS low_stock_items, avg(low_stock_flg_wk::INTEGER) AS low_stock_share,
    median(wks_sply::DOUBLE) AS median_wks_sply
FROM weekly_fact LEFT JOIN warehouse_dim ON warehouse_sk = w_warehouse_sk
GROUP BY ALL
