-- uses: weekly_sales_inventory, weekly_incremental
WITH rebuilt AS (
    SELECT d_date_sk AS sold_wk_sk FROM date_dim WHERE d_date BETWEEN DATE '2022-12-11' AND DATE '2022-12-18'
)
SELECT * FROM weekly_sales_inventory SEMI JOIN rebuilt USING (sold_wk_sk)
UNION ALL
SELECT * FROM weekly_incremental ANTI JOIN rebuilt USING (sold_wk_sk)
