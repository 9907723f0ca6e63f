WITH counts(table_name, row_count, filled) AS (
    SELECT 'catalog_sales', (SELECT count(*) FROM catalog_sales), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM catalog_sales) filled
    UNION ALL
    SELECT 'web_sales', (SELECT count(*) FROM web_sales), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM web_sales) filled
    UNION ALL
    SELECT 'customer_extracts', (SELECT count(*) FROM customer_extracts), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM customer_extracts) filled
    UNION ALL
    SELECT 'customer_address', (SELECT count(*) FROM customer_address), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM customer_address) filled
    UNION ALL
    SELECT 'customer_demographics', (SELECT count(*) FROM customer_demographics), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM customer_demographics) filled
    UNION ALL
    SELECT 'household_demographics', (SELECT count(*) FROM household_demographics), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM household_demographics) filled
    UNION ALL
    SELECT 'income_band', (SELECT count(*) FROM income_band), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM income_band) filled
    UNION ALL
    SELECT 'item_dim', (SELECT count(*) FROM item_dim), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM item_dim) filled
    UNION ALL
    SELECT 'warehouse_dim', (SELECT count(*) FROM warehouse_dim), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM warehouse_dim) filled
    UNION ALL
    SELECT 'date_dim', (SELECT count(*) FROM date_dim), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM date_dim) filled
), named AS (
    SELECT *, unnest(json_keys(filled)) AS column_name, generate_subscripts(json_keys(filled), 1) AS position
    FROM counts
)
SELECT table_name, column_name, position, row_count, row_count - (filled ->> column_name)::BIGINT AS null_count
FROM named
