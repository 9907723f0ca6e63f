-- uses: customer_dim
SELECT * EXCLUDE (end_date) FROM customer_dim WHERE end_date IS NULL
