-- uses: daily_sales, weekly_fact
WITH shelves AS (
    SELECT sold_yr_num, sold_wk_num, warehouse_sk, item_sk, sum(daily_qty) AS net FROM daily_sales GROUP BY ALL
), compared AS (
    SELECT shelves.*, coalesce(sum_qty_wk, 0) AS shown, EXISTS (
        SELECT * FROM date_dim WHERE yr_num = shelves.sold_yr_num AND wk_num = shelves.sold_wk_num AND day_of_wk_num = 0
    ) AS has_week
    FROM shelves
    LEFT JOIN weekly_fact weekly
        ON weekly.sold_yr_num = shelves.sold_yr_num AND weekly.sold_wk_num = shelves.sold_wk_num
        AND weekly.item_sk = shelves.item_sk AND weekly.warehouse_sk IS NOT DISTINCT FROM shelves.warehouse_sk
)
SELECT sold_yr_num, sold_wk_num, sum(net)::BIGINT AS daily_qty, sum(IF(has_week, 0, net))::BIGINT AS no_week_qty,
    sum(IF(has_week AND net <= 0, net, 0))::BIGINT AS non_positive_qty,
    sum(IF(has_week AND net > 0, shown - net, 0))::BIGINT AS inflated_qty, sum(shown)::BIGINT AS weekly_qty
FROM compared
GROUP BY ALL
