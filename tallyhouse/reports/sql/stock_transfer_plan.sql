-- uses: dated_lines, stock_counts
WITH counted AS (
    SELECT week_start, item_sk, warehouse_sk, greatest(arg_max(on_hand, d_date), 0) AS stock
    FROM stock_counts
    GROUP BY ALL
), balances AS (
    SELECT week_start, item_sk, warehouse_sk, stock, greatest(coalesce(sum(quantity), 0), 0) AS demand
    FROM counted LEFT JOIN dated_lines USING (week_start, item_sk, warehouse_sk)
    GROUP BY ALL
), needs AS (
    SELECT *, demand - stock AS need,
        sum(need) OVER (PARTITION BY week_start, item_sk ORDER BY need DESC, warehouse_sk) AS needed
    FROM balances
    WHERE need > 0
), spares AS (
    SELECT *, stock - 2 * demand AS spare,
        sum(spare) OVER (PARTITION BY week_start, item_sk ORDER BY spare DESC, warehouse_sk) AS offered
    FROM balances
    WHERE spare > 0
)
SELECT week_start, item_sk, spares.warehouse_sk AS from_warehouse_sk, needs.warehouse_sk AS to_warehouse_sk,
    (least(needed, offered) - greatest(needed - need, offered - spare))::BIGINT AS quantity
FROM needs JOIN spares USING (week_start, item_sk)
WHERE quantity > 0
