-- uses: lines_by_header
SELECT file_date, inv_date_sk, inv_item_sk, inv_warehouse_sk, max(inv_quantity_on_hand) AS inv_quantity_on_hand
FROM lines_by_header
WHERE reason IS NULL
GROUP BY ALL
