-- uses: sales_rows
WITH days AS (
    SELECT *, (SELECT count(*) FROM sales_rows WHERE sold_date_sk = d_date_sk) AS n_sales,
        (SELECT count(*) FROM inventory WHERE inv_date_sk = d_date_sk) AS n_inventory
    FROM date_dim
)
SELECT yr_num, wk_num, count(*) AS n_days, count(*) FILTER (day_of_wk_num = 0) AS n_sundays,
    min(d_date_sk) AS first_date_sk, max(d_date_sk) AS last_date_sk,
    CASE
        WHEN n_sundays = 0 THEN 'no_sunday'
        WHEN n_sundays > 1 THEN 'many_sundays'
        WHEN arg_min(day_of_wk_num, d_date_sk) != 0 THEN 'late_sunday'
        WHEN list(d_date_sk ORDER BY d_date_sk) != range(first_date_sk, first_date_sk + 7) THEN 'not_seven_days'
        ELSE 'ok'
    END AS status,
    sum(n_sales)::BIGINT AS sales_rows, sum(n_inventory)::BIGINT AS inventory_rows
FROM days
GROUP BY yr_num, wk_num
