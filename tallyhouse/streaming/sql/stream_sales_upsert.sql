-- uses: sales_lines_upsert
SELECT * FROM sales_lines_upsert
