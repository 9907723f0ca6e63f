-- uses: dated_lines, dated_inventory
WITH sold AS (
    SELECT warehouse_sk, item_sk, yr_num, wk_num, sum(quantity) AS qty, sum(sales_amt) AS amt, sum(net_profit) AS profit
    FROM dated_lines
    GROUP BY ALL
), joined AS (
    SELECT warehouse_sk, item_sk, min(sunday.d_date_sk) AS sold_wk_sk, wk_num AS sold_wk_num, yr_num AS sold_yr_num,
        sum(qty)::BIGINT AS sum_qty_wk, sum(amt) AS sum_amt_wk, sum(profit) AS sum_profit_wk,
        sum(coalesce(on_hand, 0))::BIGINT AS inv_qty_wk
    FROM sold
    JOIN (SELECT * FROM date_dim WHERE day_of_wk_num = 0) sunday USING (yr_num, wk_num)
    LEFT JOIN dated_inventory USING (warehouse_sk, item_sk, yr_num, wk_num)
    GROUP BY ALL
)
SELECT * EXCLUDE (inv_qty_wk),
    (sign(sum_qty_wk) * ((2000000 * abs(sum_qty_wk)::HUGEINT + 7) // (2 * 7)) * 0.000001)::DECIMAL(38,6) AS avg_qty_dy,
    inv_qty_wk,
    (sign(inv_qty_wk) * ((2000000 * abs(inv_qty_wk)::HUGEINT + sum_qty_wk) // (2 * sum_qty_wk)) * 0.000001)
        ::DECIMAL(38,6) AS wks_sply,
    sum_qty_wk > 7 * inv_qty_wk::HUGEINT AS low_stock_flg_wk
FROM joined
WHERE sum_qty_wk > 0
