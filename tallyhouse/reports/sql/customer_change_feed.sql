-- uses: customer_snapshot_scd2
WITH cells AS (
    SELECT *, IF(
        column_name IN (
            'c_first_sales_date_sk', 'c_current_cdemo_sk', 'c_current_hdemo_sk', 'c_last_review_date_sk',
            'c_birth_month', 'c_birth_year', 'c_birth_day', 'c_first_shipto_date_sk'
        ), coalesce(cell, '0'), cell
    ) AS compared
    FROM (
        SELECT c_customer_sk, start_date, end_date, COLUMNS(* EXCLUDE (c_customer_sk, start_date, end_date))::VARCHAR
        FROM customer_snapshot_scd2
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (c_customer_sk, start_date, end_date))))
)
SELECT c_customer_sk, newer.start_date::DATE AS change_date, column_name,
    older.cell AS old_value, newer.cell AS new_value
FROM cells older JOIN cells newer USING (c_customer_sk, column_name)
WHERE older.end_date = newer.start_date AND older.compared IS DISTINCT FROM newer.compared
