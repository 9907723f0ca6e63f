-- uses: lines_with_customer
SELECT channel, order_number, item_sk, sold_date_sk, bill_customer_sk, quantity, sales_amt, start_date AS version_start,
    c_current_addr_sk, c_current_hdemo_sk, c_preferred_cust_flag
FROM lines_with_customer
