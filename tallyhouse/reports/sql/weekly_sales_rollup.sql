-- uses: dated_lines
SELECT CASE grouping(yr_num, wk_num, i_category, i_class)
        WHEN 0 THEN 'class' WHEN 1 THEN 'category' WHEN 3 THEN 'week' WHEN 7 THEN 'year' ELSE 'total'
    END AS level,
    yr_num, wk_num, i_category, i_class, sum(quantity)::BIGINT AS sum_qty, sum(sales_amt)::DOUBLE AS sum_amt,
    sum(net_profit)::DOUBLE AS sum_profit, count(DISTINCT item_sk) AS n_items
FROM dated_lines LEFT JOIN item_dim ON item_sk = i_item_sk
GROUP BY ROLLUP (yr_num, wk_num, i_category, i_class)
HAVING count(*) > 0
