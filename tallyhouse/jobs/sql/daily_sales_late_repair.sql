-- uses: daily_sales, usable_lines
WITH arrivals AS (
    SELECT warehouse_sk, item_sk, sold_date_sk,
        sum(quantity) FILTER (loaded_at < TIMESTAMP '2023-01-04 08:00:00')::BIGINT AS old_qty,
        count(*) FILTER (loaded_at >= TIMESTAMP '2023-01-04 08:00:00') AS new_lines
    FROM usable_lines
    GROUP BY ALL
)
SELECT daily.*, IF(old_qty IS NULL, 'insert', 'update') AS action, old_qty, new_lines
FROM daily_sales daily
JOIN arrivals ON arrivals.warehouse_sk IS NOT DISTINCT FROM daily.warehouse_sk AND arrivals.item_sk = daily.item_sk
    AND arrivals.sold_date_sk = daily.sold_date_sk
WHERE new_lines > 0
