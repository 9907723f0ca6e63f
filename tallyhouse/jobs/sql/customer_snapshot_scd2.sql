-- uses: customer_sightings
WITH changes AS (
    SELECT * FROM customer_sightings
    QUALIFY (texts, numbers)
        IS DISTINCT FROM lag((texts, numbers)) OVER (PARTITION BY c_customer_sk ORDER BY start_date)
)
SELECT * EXCLUDE (texts, numbers), lead(start_date) OVER (PARTITION BY c_customer_sk ORDER BY start_date) AS end_date
FROM changes
