-- uses: dated_lines
WITH weeks AS (
    SELECT item_sk, yr_num, wk_num, sum(sales_amt) AS amount FROM dated_lines GROUP BY ALL
), compared AS (
    SELECT own.item_sk, own.yr_num, own.wk_num, own.amount,
        sum(other.amount) FILTER (other.yr_num = own.yr_num - 1 AND other.wk_num = own.wk_num) AS previous,
        sum(other.amount) FILTER (other.yr_num = own.yr_num) AS to_date,
        sum(other.amount) FILTER (other.yr_num = own.yr_num - 1) AS previous_to_date
    FROM weeks own JOIN weeks other ON other.item_sk = own.item_sk AND other.wk_num <= own.wk_num
    GROUP BY ALL
)
SELECT item_sk, yr_num, wk_num, amount::DOUBLE AS sum_amt, previous::DOUBLE AS prev_amt,
    CASE WHEN previous > 0 THEN (amount - previous)::DOUBLE / previous::DOUBLE END AS growth,
    to_date::DOUBLE AS ytd_amt, coalesce(previous_to_date, 0)::DOUBLE AS prev_ytd_amt
FROM compared
