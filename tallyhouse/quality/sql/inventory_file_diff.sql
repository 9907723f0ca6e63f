-- uses: file_counts
WITH pairs AS (
    SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS previous_date
    FROM (SELECT DISTINCT file_date FROM inventory_files)
    QUALIFY previous_date IS NOT NULL
), newer AS (
    SELECT file_counts.*, true AS in_newer FROM file_counts JOIN pairs USING (file_date)
), older AS (
    SELECT file_counts.* REPLACE (pairs.file_date AS file_date), true AS in_older
    FROM file_counts JOIN pairs ON file_counts.file_date = previous_date
)
SELECT file_date, inv_date_sk, inv_item_sk, inv_warehouse_sk,
    CASE WHEN in_older IS NULL THEN 'added' WHEN in_newer IS NULL THEN 'removed' ELSE 'changed' END AS change,
    older.inv_quantity_on_hand AS old_quantity, newer.inv_quantity_on_hand AS new_quantity
FROM older FULL JOIN newer USING (file_date, inv_date_sk, inv_item_sk, inv_warehouse_sk)
WHERE change != 'changed' OR old_quantity IS DISTINCT FROM new_quantity
