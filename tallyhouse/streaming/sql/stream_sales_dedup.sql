-- uses: sales_rows
SELECT DISTINCT * EXCLUDE (loaded_at) FROM sales_rows
