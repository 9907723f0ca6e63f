-- uses: dated_lines
SELECT yr_num, wk_num, item_sk,
    coalesce(sum(quantity) FILTER (channel = 'catalog'), 0)::BIGINT AS catalog_qty,
    coalesce(sum(quantity) FILTER (channel = 'web'), 0)::BIGINT AS web_qty,
    coalesce(sum(sales_amt) FILTER (channel = 'catalog'), 0)::DOUBLE AS catalog_amt,
    coalesce(sum(sales_amt) FILTER (channel = 'web'), 0)::DOUBLE AS web_amt,
    CASE WHEN sum(sales_amt) > 0 THEN web_amt / sum(sales_amt)::DOUBLE END AS web_share,
    IF(count(DISTINCT channel) = 2, 'both', min(channel)) AS channels
FROM dated_lines
GROUP BY yr_num, wk_num, item_sk
