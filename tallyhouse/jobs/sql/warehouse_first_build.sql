-- uses: daily_sales, weekly_fact, customer_snapshot_scd2, customer_dim
SELECT 'daily_aggregated_sales' AS table_name, count(*) AS row_count, 8::BIGINT AS column_count,
    coalesce(sum(daily_qty), 0)::BIGINT AS total_qty, NULL::BIGINT AS open_versions
FROM daily_sales
UNION ALL
SELECT 'weekly_sales_inventory', count(*), 12, coalesce(sum(sum_qty_wk), 0)::BIGINT, NULL FROM weekly_fact
UNION ALL
SELECT 'customer_snapshot', count(*), 20, NULL, count(*) - count(end_date) FROM customer_snapshot_scd2
UNION ALL
SELECT 'customer_dim', count(*), 45, NULL, count(*) - count(end_date) FROM customer_dim
