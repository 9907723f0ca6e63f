-- uses: stepwise_weekly_fact
WITH shown AS (
    SELECT files_through AS run_date, fact.*
    FROM stepwise_weekly_fact fact JOIN scheduled_runs ON fact.schedule = scheduled_runs.schedule AND step = run
    WHERE files_through IS NOT NULL
), totals AS (
    SELECT run_date, sold_yr_num, sold_wk_num, item_sk,
        sum(sum_amt_wk::DECIMAL(38,2)) AS amount, sum(sum_qty_wk) AS sum_qty_wk
    FROM shown
    GROUP BY ALL
), ranks AS (
    SELECT *, rank() OVER (alike ORDER BY score DESC) AS from_top, rank() OVER (alike ORDER BY score) AS from_bottom
    FROM (
        SELECT *, 'amount' AS measure, amount AS score FROM totals
        UNION ALL SELECT *, 'quantity', sum_qty_wk FROM totals
    )
    WINDOW alike AS (PARTITION BY run_date, sold_yr_num, sold_wk_num, measure)
)
SELECT run_date, report, sold_yr_num, sold_wk_num, count(*) AS n_rows, count(DISTINCT item_sk) AS n_items,
    sum(sum_qty_wk)::BIGINT AS total_qty, sum(inv_qty_wk)::BIGINT AS total_on_hand
FROM (
    SELECT 'weekly_sales_inventory' AS report, * FROM shown
    UNION ALL BY NAME SELECT 'low_supply_items' AS report, * FROM shown WHERE wks_sply < 1
    UNION ALL BY NAME SELECT 'low_stock_items' AS report, * EXCLUDE (sum_qty_wk) FROM shown WHERE low_stock_flg_wk
    UNION ALL BY NAME SELECT 'top_items_week' AS report, * FROM ranks WHERE from_top <= 10
    UNION ALL BY NAME SELECT 'bottom_items_week' AS report, * FROM ranks WHERE from_bottom <= 10
)
GROUP BY ALL
