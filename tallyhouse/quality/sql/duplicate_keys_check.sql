-- uses: sales_rows
WITH states(table_name, key_text, state) AS (
    SELECT channel || '_sales', concat_ws('|', order_number, item_sk), to_json(line)
    FROM (SELECT * EXCLUDE (loaded_at) FROM sales_rows) line
    UNION ALL
    SELECT 'inventory', concat_ws('|', inv_date_sk, inv_item_sk, inv_warehouse_sk), to_json(inventory) FROM inventory
    UNION ALL
    SELECT 'customer_extracts', concat_ws('|', c_customer_sk, extract_date), to_json(customer_extracts)
    FROM customer_extracts
)
SELECT table_name, key_text, count(*) AS n_rows, count(DISTINCT state) AS n_states, n_states > 1 AS conflicting
FROM states
GROUP BY table_name, key_text
HAVING n_rows > 1
