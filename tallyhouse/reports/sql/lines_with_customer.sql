-- uses: dated_lines, customer_dim
SELECT * FROM dated_lines
LEFT JOIN customer_dim
    ON bill_customer_sk = c_customer_sk AND start_date <= d_date AND d_date < coalesce(end_date, 'infinity')
