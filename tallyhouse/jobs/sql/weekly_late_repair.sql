-- uses: weekly_sales_inventory
SELECT * FROM weekly_sales_inventory
