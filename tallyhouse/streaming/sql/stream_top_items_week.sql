-- uses: dated_lines
SELECT yr_num, wk_num, item_sk, rank() OVER (PARTITION BY yr_num, wk_num ORDER BY sum(sales_amt) DESC) AS item_rank,
    sum(sales_amt)::DOUBLE AS sum_amt, sum(quantity)::BIGINT AS sum_qty
FROM dated_lines
GROUP BY yr_num, wk_num, item_sk
QUALIFY item_rank <= 10
