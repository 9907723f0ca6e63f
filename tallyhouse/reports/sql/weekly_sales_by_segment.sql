-- uses: lines_with_customer
SELECT yr_num, wk_num, ca_state, hd_income_band_sk, sum(quantity)::BIGINT AS sum_qty, sum(sales_amt)::DOUBLE AS sum_amt,
    count(DISTINCT bill_customer_sk) AS n_customers
FROM lines_with_customer
GROUP BY ALL
