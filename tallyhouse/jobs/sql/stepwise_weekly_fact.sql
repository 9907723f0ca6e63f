-- uses: picked_up_lines, scheduled_runs, lines_by_position
-- The weekly table after each `step` of each schedule. `steps` follows which run last computed each stored week.
WITH RECURSIVE runs AS (
    SELECT *, (
        SELECT max(file_date) FROM (SELECT file_date FROM lines_by_position GROUP BY ALL HAVING count(reason) = 0)
        WHERE file_date <= files_through
    ) AS file_date
    FROM scheduled_runs
), stock AS (
    SELECT schedule, run, inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, yr_num, wk_num, inv_quantity_on_hand
    FROM (
        SELECT * FROM runs JOIN inventory ON file_date IS NULL
        UNION ALL BY NAME
        SELECT * FROM runs JOIN lines_by_position USING (file_date)
    ) JOIN date_dim ON inv_date_sk = d_date_sk
), sold AS (
    SELECT schedule, run, warehouse_sk, item_sk, yr_num, wk_num,
        sum(quantity) AS qty, sum(sales_amt) AS amt, sum(net_profit) AS profit
    FROM runs JOIN picked_up_lines USING (schedule) JOIN date_dim ON sold_date_sk = d_date_sk
    WHERE first_run <= run
    GROUP BY ALL
), computed AS (
    SELECT schedule, run, warehouse_sk, item_sk, min(sunday.d_date_sk) AS sold_wk_sk, wk_num AS sold_wk_num,
        yr_num AS sold_yr_num, sum(qty)::BIGINT AS sum_qty_wk, sum(amt)::DOUBLE AS sum_amt_wk,
        sum(profit)::DOUBLE AS sum_profit_wk, sum(coalesce(inv_quantity_on_hand, 0))::BIGINT AS inv_qty_wk
    FROM sold
    JOIN (SELECT * FROM date_dim WHERE day_of_wk_num = 0) sunday USING (yr_num, wk_num)
    LEFT JOIN stock USING (schedule, run, warehouse_sk, item_sk, yr_num, wk_num)
    WHERE qty > 0
    GROUP BY ALL
), steps(schedule, step, sold_wk_sk, run) AS (
    SELECT DISTINCT schedule, 0::BIGINT, 0::BIGINT, NULL::BIGINT FROM runs
    UNION ALL (
        WITH marks AS (
            SELECT steps.schedule, runs.run AS step, max(sold_wk_sk) AS mark
            FROM steps JOIN runs ON runs.schedule = steps.schedule AND runs.run = step + 1
            GROUP BY ALL
        )
        SELECT schedule, marks.step, sold_wk_sk, run FROM steps JOIN marks USING (schedule)
        WHERE sold_wk_sk < mark OR run IS NULL
        UNION
        SELECT schedule, step, sold_wk_sk, run FROM computed JOIN marks USING (schedule)
        WHERE run = step AND sold_wk_sk >= mark
    )
)
SELECT * EXCLUDE (run, inv_qty_wk),
    (sign(sum_qty_wk) * ((2000000 * abs(sum_qty_wk)::HUGEINT + 7) // (2 * 7)) * 0.000001)::DECIMAL(38,6) AS avg_qty_dy,
    inv_qty_wk,
    (sign(inv_qty_wk) * ((2000000 * abs(inv_qty_wk)::HUGEINT + sum_qty_wk) // (2 * sum_qty_wk)) * 0.000001)
        ::DECIMAL(38,6) AS wks_sply,
    sum_qty_wk > 7 * inv_qty_wk::HUGEINT AS low_stock_flg_wk
FROM computed JOIN steps USING (schedule, run, sold_wk_sk)
