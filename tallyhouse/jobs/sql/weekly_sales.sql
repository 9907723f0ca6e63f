-- uses: dated_lines
SELECT warehouse_sk, item_sk, sold_wk_sk, wk_num AS sold_wk_num, yr_num AS sold_yr_num,
    sum(quantity)::BIGINT AS sum_qty_wk, sum(sales_amt)::DOUBLE AS sum_amt_wk, sum(net_profit)::DOUBLE AS sum_profit_wk
FROM dated_lines
JOIN (
    SELECT yr_num, wk_num, min(d_date_sk) AS sold_wk_sk FROM date_dim WHERE day_of_wk_num = 0 GROUP BY ALL
) USING (yr_num, wk_num)
GROUP BY ALL
