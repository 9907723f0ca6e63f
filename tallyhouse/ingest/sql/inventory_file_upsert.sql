-- uses: file_counts
SELECT inv_date_sk, inv_item_sk, inv_quantity_on_hand, inv_warehouse_sk, file_date AS source_file_date
FROM (
    SELECT inv_date_sk, inv_item_sk, inv_warehouse_sk, max(inv_quantity_on_hand) AS inv_quantity_on_hand
    FROM inventory
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM file_counts
)
QUALIFY row_number() OVER (
    PARTITION BY inv_date_sk, inv_item_sk, inv_warehouse_sk ORDER BY file_date DESC NULLS LAST
) = 1
