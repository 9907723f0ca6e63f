-- uses: daily_demand, stock_counts
WITH spans AS (
    SELECT item_sk, warehouse_sk, d_date AS count_date, lag(d_date) OVER in_time AS prev_date, on_hand,
        lag(on_hand) OVER in_time AS prev_on_hand
    FROM stock_counts
    WINDOW in_time AS (PARTITION BY item_sk, warehouse_sk ORDER BY d_date)
    QUALIFY prev_date IS NOT NULL
), sold AS (
    SELECT spans.*, coalesce(sum(qty) FILTER (sold_date > prev_date AND sold_date <= count_date), 0)::BIGINT AS sold_qty
    FROM spans LEFT JOIN daily_demand USING (item_sk, warehouse_sk)
    GROUP BY ALL
)
SELECT *, on_hand - prev_on_hand + sold_qty AS implied_receipts FROM sold
