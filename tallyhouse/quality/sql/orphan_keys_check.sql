WITH customers AS (
    SELECT DISTINCT c_customer_sk FROM customer_extracts
), checks(table_name, column_name, n_rows, filled_rows, orphans) AS (
    SELECT 'catalog_sales', 'cs_item_sk', count(*), count(cs_item_sk),
        list(cs_item_sk) FILTER (cs_item_sk IS NOT NULL AND i_item_sk IS NULL)
    FROM catalog_sales LEFT JOIN item_dim ON cs_item_sk = i_item_sk
    UNION ALL
    SELECT 'catalog_sales', 'cs_warehouse_sk', count(*), count(cs_warehouse_sk),
        list(cs_warehouse_sk) FILTER (cs_warehouse_sk IS NOT NULL AND w_warehouse_sk IS NULL)
    FROM catalog_sales LEFT JOIN warehouse_dim ON cs_warehouse_sk = w_warehouse_sk
    UNION ALL
    SELECT 'catalog_sales', 'cs_sold_date_sk', count(*), count(cs_sold_date_sk),
        list(cs_sold_date_sk) FILTER (cs_sold_date_sk IS NOT NULL AND d_date_sk IS NULL)
    FROM catalog_sales LEFT JOIN date_dim ON cs_sold_date_sk = d_date_sk
    UNION ALL
    SELECT 'catalog_sales', 'cs_bill_customer_sk', count(*), count(cs_bill_customer_sk),
        list(cs_bill_customer_sk) FILTER (cs_bill_customer_sk IS NOT NULL AND c_customer_sk IS NULL)
    FROM catalog_sales LEFT JOIN customers ON cs_bill_customer_sk = c_customer_sk
    UNION ALL
    SELECT 'web_sales', 'ws_item_sk', count(*), count(ws_item_sk),
        list(ws_item_sk) FILTER (ws_item_sk IS NOT NULL AND i_item_sk IS NULL)
    FROM web_sales LEFT JOIN item_dim ON ws_item_sk = i_item_sk
    UNION ALL
    SELECT 'web_sales', 'ws_warehouse_sk', count(*), count(ws_warehouse_sk),
        list(ws_warehouse_sk) FILTER (ws_warehouse_sk IS NOT NULL AND w_warehouse_sk IS NULL)
    FROM web_sales LEFT JOIN warehouse_dim ON ws_warehouse_sk = w_warehouse_sk
    UNION ALL
    SELECT 'web_sales', 'ws_sold_date_sk', count(*), count(ws_sold_date_sk),
        list(ws_sold_date_sk) FILTER (ws_sold_date_sk IS NOT NULL AND d_date_sk IS NULL)
    FROM web_sales LEFT JOIN date_dim ON ws_sold_date_sk = d_date_sk
    UNION ALL
    SELECT 'web_sales', 'ws_bill_customer_sk', count(*), count(ws_bill_customer_sk),
        list(ws_bill_customer_sk) FILTER (ws_bill_customer_sk IS NOT NULL AND c_customer_sk IS NULL)
    FROM web_sales LEFT JOIN customers ON ws_bill_customer_sk = c_customer_sk
    UNION ALL
    SELECT 'inventory', 'inv_item_sk', count(*), count(inv_item_sk),
        list(inv_item_sk) FILTER (inv_item_sk IS NOT NULL AND i_item_sk IS NULL)
    FROM inventory LEFT JOIN item_dim ON inv_item_sk = i_item_sk
    UNION ALL
    SELECT 'inventory', 'inv_warehouse_sk', count(*), count(inv_warehouse_sk),
        list(inv_warehouse_sk) FILTER (inv_warehouse_sk IS NOT NULL AND w_warehouse_sk IS NULL)
    FROM inventory LEFT JOIN warehouse_dim ON inv_warehouse_sk = w_warehouse_sk
    UNION ALL
    SELECT 'inventory', 'inv_date_sk', count(*), count(inv_date_sk),
        list(inv_date_sk) FILTER (inv_date_sk IS NOT NULL AND d_date_sk IS NULL)
    FROM inventory LEFT JOIN date_dim ON inv_date_sk = d_date_sk
    UNION ALL
    SELECT 'customer_extracts', 'c_current_addr_sk', count(*), count(c_current_addr_sk),
        list(c_current_addr_sk) FILTER (c_current_addr_sk IS NOT NULL AND ca_address_sk IS NULL)
    FROM customer_extracts LEFT JOIN customer_address ON c_current_addr_sk = ca_address_sk
    UNION ALL
    SELECT 'customer_extracts', 'c_current_cdemo_sk', count(*), count(c_current_cdemo_sk),
        list(c_current_cdemo_sk) FILTER (c_current_cdemo_sk IS NOT NULL AND cd_demo_sk IS NULL)
    FROM customer_extracts LEFT JOIN customer_demographics ON c_current_cdemo_sk = cd_demo_sk
    UNION ALL
    SELECT 'customer_extracts', 'c_current_hdemo_sk', count(*), count(c_current_hdemo_sk),
        list(c_current_hdemo_sk) FILTER (c_current_hdemo_sk IS NOT NULL AND hd_demo_sk IS NULL)
    FROM customer_extracts LEFT JOIN household_demographics ON c_current_hdemo_sk = hd_demo_sk
    UNION ALL
    SELECT 'household_demographics', 'hd_income_band_sk', count(*), count(hd_income_band_sk),
        list(hd_income_band_sk) FILTER (hd_income_band_sk IS NOT NULL AND ib_income_band_sk IS NULL)
    FROM household_demographics LEFT JOIN income_band ON hd_income_band_sk = ib_income_band_sk
)
SELECT table_name, column_name, n_rows, n_rows - filled_rows AS null_rows, coalesce(len(orphans), 0) AS orphan_rows,
    coalesce(len(list_distinct(orphans)), 0) AS orphan_keys
FROM checks
