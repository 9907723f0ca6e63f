-- uses: stock_counts
WITH counted AS (SELECT DISTINCT item_sk, warehouse_sk, week_start FROM stock_counts)
SELECT before.item_sk, before.warehouse_sk, before.week_start + 7 AS first_missing_week,
    after.week_start - 7 AS last_missing_week, (after.week_start - before.week_start) // 7 - 1 AS missing_weeks
FROM counted before
ASOF JOIN counted after
    ON after.item_sk = before.item_sk AND after.warehouse_sk = before.warehouse_sk
        AND before.week_start < after.week_start
WHERE missing_weeks > 0
