-- uses: dated_lines, stock_counts
WITH weeks AS (
    SELECT yr_num, wk_num, item_sk, warehouse_sk, arg_max(on_hand, d_date) AS stock FROM stock_counts GROUP BY ALL
), years AS (
    SELECT yr_num, item_sk, warehouse_sk, count(*) AS n_weeks, avg(stock) AS avg_stock,
        count(*) FILTER (stock <= 0) AS stockout_weeks
    FROM weeks
    GROUP BY ALL
), sold AS (
    SELECT yr_num, item_sk, warehouse_sk, sum(quantity)::BIGINT AS qty FROM dated_lines GROUP BY ALL
)
SELECT years.*, coalesce(qty, 0) AS sold_qty, CASE WHEN avg_stock > 0 THEN sold_qty / avg_stock END AS turns
FROM years LEFT JOIN sold USING (yr_num, item_sk, warehouse_sk)
