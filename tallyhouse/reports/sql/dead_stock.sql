-- uses: dated_lines, stock_counts
WITH sales AS (
    SELECT DISTINCT item_sk, warehouse_sk, d_date AS sold_date FROM dated_lines WHERE quantity > 0
)
SELECT counts.item_sk, counts.warehouse_sk, d_date AS count_date, on_hand, sold_date AS last_sold_date,
    d_date - sold_date AS idle_days, (on_hand * i_wholesale_cost)::DOUBLE AS stock_value
FROM stock_counts counts
ASOF LEFT JOIN sales
    ON sales.item_sk = counts.item_sk AND sales.warehouse_sk = counts.warehouse_sk AND d_date >= sold_date
LEFT JOIN item_dim ON counts.item_sk = i_item_sk
WHERE on_hand > 0 AND (sold_date IS NULL OR sold_date < d_date - 55)
