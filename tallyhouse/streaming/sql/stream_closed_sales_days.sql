-- uses: usable_lines
WITH loads AS (
    SELECT *, julian(loaded_at::DATE)::BIGINT AS load_day FROM usable_lines
), clock AS (
    SELECT min(newest) AS today FROM (SELECT max(load_day) AS newest FROM loads GROUP BY channel) HAVING count(*) = 2
)
SELECT warehouse_sk, item_sk, sold_date_sk, wk_num AS sold_wk_num, yr_num AS sold_yr_num,
    sum(quantity)::BIGINT AS daily_qty, sum(sales_amt)::DOUBLE AS daily_sales_amt,
    sum(net_profit)::DOUBLE AS daily_net_profit
FROM loads LEFT JOIN date_dim ON sold_date_sk = d_date_sk
WHERE sold_date_sk >= load_day - 2 AND sold_date_sk < (SELECT today - 2 FROM clock)
GROUP BY ALL
