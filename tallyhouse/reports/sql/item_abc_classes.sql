-- uses: dated_lines
WITH amounts AS (
    SELECT yr_num, item_sk, sum(sales_amt) AS amount FROM dated_lines GROUP BY ALL HAVING amount > 0
), ordered AS (
    SELECT *, row_number() OVER best_first AS position, sum(amount) OVER best_first AS running,
        sum(amount) OVER (PARTITION BY yr_num) AS total
    FROM amounts
    WINDOW best_first AS (PARTITION BY yr_num ORDER BY amount DESC, item_sk)
)
SELECT yr_num, item_sk, amount::DOUBLE AS sum_amt, position, running::DOUBLE / total::DOUBLE AS cum_share,
    CASE WHEN running - amount < 0.80 * total THEN 'A' WHEN running - amount < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ordered
