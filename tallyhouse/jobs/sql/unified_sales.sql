-- uses: usable_lines
SELECT channel, order_number, warehouse_sk, item_sk, sold_date_sk, quantity, sales_amt, net_profit FROM usable_lines
