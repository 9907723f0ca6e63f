-- uses: dated_inventory
SELECT yr_num, wk_num, item_sk, warehouse_sk, count(*) AS n_rows, sum(on_hand)::BIGINT AS sum_on_hand,
    max(d_date_sk) AS last_date_sk, last(on_hand ORDER BY d_date_sk, on_hand) AS week_end_on_hand
FROM dated_inventory
GROUP BY ALL
