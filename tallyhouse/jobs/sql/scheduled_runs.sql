-- The runs of the incremental and of the nightly schedule. Inventory files up to `files_through` have been offered.
SELECT schedule, row_number() OVER (PARTITION BY schedule ORDER BY run_at) AS run, run_at, files_through
FROM (
    SELECT 'incremental' AS schedule, run_at::TIMESTAMP AS run_at, NULL::DATE AS files_through
    FROM (VALUES ('2022-12-29 08:00:00'), ('2023-01-04 08:00:00'), ('infinity')) times(run_at)
    UNION
    SELECT 'nightly', min(file_date), NULL FROM inventory_files HAVING count(*) > 0
    UNION
    SELECT 'nightly', file_date + INTERVAL 8 HOURS, file_date FROM inventory_files
)
