-- uses: sales_rows
SELECT * FROM sales_rows
QUALIFY row_number() OVER (
    PARTITION BY channel, order_number, item_sk
    ORDER BY loaded_at DESC, sold_date_sk DESC NULLS LAST, sold_time_sk DESC NULLS LAST,
        bill_customer_sk DESC NULLS LAST, warehouse_sk DESC NULLS LAST, quantity DESC NULLS LAST,
        list_price DESC NULLS LAST, sales_price DESC NULLS LAST, net_profit DESC NULLS LAST
) = 1
