-- uses: lines_by_position, inventory_file_check
SELECT inv_date_sk, inv_item_sk, inv_quantity_on_hand, inv_warehouse_sk
FROM lines_by_position
WHERE file_date = (SELECT max(file_date) FROM inventory_file_check WHERE accepted)
