-- uses: daily_demand, stock_counts
WITH days AS (
    SELECT sold.item_sk, sold.warehouse_sk, sold_date, qty AS daily_qty, d_date AS count_date, on_hand AS counted_qty
    FROM daily_demand sold
    ASOF LEFT JOIN stock_counts counts
        ON counts.item_sk = sold.item_sk AND counts.warehouse_sk = sold.warehouse_sk AND sold_date >= d_date
    WHERE sold.warehouse_sk IS NOT NULL
)
SELECT *, counted_qty - (
    SELECT coalesce(sum(qty), 0)::BIGINT FROM daily_demand since
    WHERE since.item_sk = days.item_sk AND since.warehouse_sk = days.warehouse_sk
        AND since.sold_date > count_date AND since.sold_date <= days.sold_date
) AS est_on_hand
FROM days
