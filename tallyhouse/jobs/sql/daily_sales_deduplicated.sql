-- uses: sales_lines_upsert
SELECT warehouse_sk, item_sk, sold_date_sk, wk_num AS sold_wk_num, yr_num AS sold_yr_num,
    sum(quantity)::BIGINT AS daily_qty, sum(quantity * sales_price)::DOUBLE AS daily_sales_amt,
    sum(net_profit)::DOUBLE AS daily_net_profit
FROM sales_lines_upsert LEFT JOIN date_dim ON sold_date_sk = d_date_sk
WHERE quantity IS NOT NULL AND sales_price IS NOT NULL AND sold_date_sk >= 0
GROUP BY ALL
