-- uses: customer_snapshot_scd2_parity
WITH versions AS (
    SELECT *, (
        SELECT count(*) FROM customer_snapshot_scd2_parity later
        WHERE later.c_customer_sk = version.c_customer_sk AND later.start_date > version.start_date
            AND later.start_date < coalesce(version.end_date, 'infinity')
    ) AS later_overlaps
    FROM customer_snapshot_scd2_parity version
)
SELECT c_customer_sk, count(*) AS n_versions, count(*) - count(end_date) AS open_versions,
    sum(later_overlaps)::BIGINT AS overlapping_pairs
FROM versions
GROUP BY ALL
HAVING open_versions != 1 OR overlapping_pairs > 0
