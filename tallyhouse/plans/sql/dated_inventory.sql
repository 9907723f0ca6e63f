-- uses: calendar_days
SELECT inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, coalesce(inv_quantity_on_hand, 0) AS on_hand,
    calendar_days.*
FROM inventory JOIN calendar_days ON inv_date_sk = d_date_sk
