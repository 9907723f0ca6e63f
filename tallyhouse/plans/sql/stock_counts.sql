-- uses: calendar_days
SELECT inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, d_date, yr_num, wk_num, week_start,
    max(inv_quantity_on_hand) AS on_hand
FROM inventory JOIN calendar_days ON inv_date_sk = d_date_sk
WHERE inv_quantity_on_hand IS NOT NULL
GROUP BY ALL
