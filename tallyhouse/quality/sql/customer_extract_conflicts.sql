SELECT * FROM customer_extracts
SEMI JOIN (
    SELECT c_customer_sk, extract_date FROM (SELECT DISTINCT * FROM customer_extracts) GROUP BY ALL HAVING count(*) > 1
) USING (c_customer_sk, extract_date)
