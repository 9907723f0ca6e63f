-- uses: dated_lines, inventory_by_week
WITH days AS (
    SELECT yr_num, wk_num, warehouse_sk, item_sk, sold_date_sk, coalesce(week_end_on_hand, 0) AS inv_qty_wk,
        sum(quantity)::BIGINT AS qty
    FROM dated_lines LEFT JOIN inventory_by_week USING (yr_num, wk_num, warehouse_sk, item_sk)
    GROUP BY ALL
)
SELECT yr_num, wk_num, warehouse_sk, item_sk, inv_qty_wk, count(*) FILTER (qty > greatest(inv_qty_wk, 0)) AS low_days,
    min(sold_date_sk) FILTER (qty > greatest(inv_qty_wk, 0)) AS first_low_date_sk, max(qty) AS max_daily_qty
FROM days
GROUP BY ALL
HAVING low_days > 0
