-- uses: file_counts
SELECT inv_item_sk, inv_warehouse_sk, inv_date_sk, inv_quantity_on_hand, file_date
FROM file_counts
WHERE inv_quantity_on_hand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inv_item_sk, inv_warehouse_sk ORDER BY inv_date_sk DESC, file_date DESC) = 1
