-- uses: dated_lines
SELECT item_sk, warehouse_sk, d_date AS sold_date, sum(quantity)::BIGINT AS qty FROM dated_lines GROUP BY ALL
