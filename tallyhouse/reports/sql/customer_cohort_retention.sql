-- uses: dated_lines
WITH purchases AS (
    SELECT *, date_trunc('month', min(d_date) OVER (PARTITION BY bill_customer_sk))::DATE AS cohort_month
    FROM dated_lines
    WHERE quantity > 0 AND bill_customer_sk IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT bill_customer_sk) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, d_date) AS months_since, cohort_size,
    count(DISTINCT bill_customer_sk) AS active_customers, active_customers / cohort_size AS retention,
    sum(sales_amt)::DOUBLE AS sum_amt
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
