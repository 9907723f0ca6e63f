-- uses: daily_demand, stock_counts
WITH stocked AS (
    SELECT item_sk, warehouse_sk, last_day, arg_max(on_hand, d_date) AS on_hand
    FROM (SELECT *, max(d_date) OVER () AS last_day FROM stock_counts)
    WHERE d_date > last_day - 182
    GROUP BY ALL
), periods AS (
    SELECT item_sk, warehouse_sk, on_hand, period_end,
        coalesce(sum(qty) FILTER (sold_date BETWEEN period_end - 6 AND period_end), 0) AS demand
    FROM (SELECT *, last_day - 7 * unnest(range(26))::INTEGER AS period_end FROM stocked)
    LEFT JOIN daily_demand USING (item_sk, warehouse_sk)
    GROUP BY ALL
)
SELECT item_sk, warehouse_sk, on_hand, avg(demand) AS mean_demand, stddev_samp(demand) AS sd_demand,
    2 * mean_demand + 1.65 * sqrt(2) * sd_demand AS reorder_point, on_hand < reorder_point AS reorder
FROM periods
GROUP BY item_sk, warehouse_sk, on_hand
