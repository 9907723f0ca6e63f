-- uses: dated_lines, inventory_by_week
WITH sold AS (
    SELECT yr_num, wk_num, item_sk, sum(quantity)::BIGINT AS qty FROM dated_lines GROUP BY ALL HAVING qty > 0
), pooled AS (
    SELECT yr_num, wk_num, item_sk, qty, coalesce(sum(week_end_on_hand), 0)::BIGINT AS stock,
        count(warehouse_sk) AS n_warehouses
    FROM sold LEFT JOIN inventory_by_week USING (yr_num, wk_num, item_sk)
    GROUP BY ALL
)
SELECT yr_num, wk_num, item_sk, qty AS sum_qty_wk, stock AS inv_on_hand_qty_wk, n_warehouses,
    (sign(stock) * ((2000000 * abs(stock)::HUGEINT + qty) // (2 * qty)) * 0.000001)::DECIMAL(38,6) AS wks_sply,
    qty > 7 * stock::HUGEINT AS low_stock_flg_wk
FROM pooled
