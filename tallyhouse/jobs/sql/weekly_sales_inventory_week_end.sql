-- uses: weekly_sales, inventory_by_week
WITH joined AS (
    SELECT sold.*, coalesce(week_end_on_hand, 0) AS inv_qty_wk
    FROM weekly_sales sold
    LEFT JOIN inventory_by_week stock ON stock.item_sk = sold.item_sk AND stock.warehouse_sk = sold.warehouse_sk
        AND yr_num = sold_yr_num AND wk_num = sold_wk_num
)
SELECT * EXCLUDE (inv_qty_wk),
    (sign(sum_qty_wk) * ((2000000 * abs(sum_qty_wk)::HUGEINT + 7) // (2 * 7)) * 0.000001)::DECIMAL(38,6) AS avg_qty_dy,
    inv_qty_wk,
    (sign(inv_qty_wk) * ((2000000 * abs(inv_qty_wk)::HUGEINT + sum_qty_wk) // (2 * sum_qty_wk)) * 0.000001)
        ::DECIMAL(38,6) AS wks_sply,
    sum_qty_wk > 7 * inv_qty_wk::HUGEINT AS low_stock_flg_wk
FROM joined
WHERE sum_qty_wk > 0
