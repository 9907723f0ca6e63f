-- uses: sales_rows
SELECT *, (quantity * sales_price)::DECIMAL(38,2) AS sales_amt
FROM sales_rows
WHERE quantity IS NOT NULL AND sales_price IS NOT NULL AND sold_date_sk >= 0
