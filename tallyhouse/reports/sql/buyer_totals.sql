-- uses: dated_lines
SELECT bill_customer_sk AS customer_sk, (SELECT max(d_date) FROM dated_lines) - max(d_date) AS recency_days,
    count(DISTINCT (channel, order_number)) AS n_orders, sum(sales_amt) AS amount,
    avg((channel = 'web')::INTEGER) AS web_share
FROM dated_lines
WHERE bill_customer_sk IS NOT NULL
GROUP BY bill_customer_sk
