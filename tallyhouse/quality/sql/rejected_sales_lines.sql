-- uses: sales_rows
SELECT channel, order_number, item_sk, sold_date_sk, warehouse_sk, quantity, sales_price, loaded_at,
    CASE
        WHEN sold_date_sk IS NULL THEN 'no_date'
        WHEN sold_date_sk < 0 THEN 'negative_date'
        WHEN quantity IS NULL THEN 'no_quantity'
        WHEN sales_price IS NULL THEN 'no_price'
    END AS reason
FROM sales_rows
WHERE reason IS NOT NULL
