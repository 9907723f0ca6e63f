-- uses: customer_snapshot_scd2
SELECT * FROM customer_snapshot_scd2
