-- uses: usable_lines
SELECT warehouse_sk, item_sk, sold_date_sk, wk_num AS sold_wk_num, yr_num AS sold_yr_num,
    sum(quantity)::BIGINT AS daily_qty, sum(sales_amt)::DOUBLE AS daily_sales_amt,
    sum(net_profit)::DOUBLE AS daily_net_profit
FROM usable_lines LEFT JOIN date_dim ON sold_date_sk = d_date_sk
GROUP BY ALL
