-- uses: dated_lines
WITH ranked AS (
    SELECT week_start, item_sk, sum(sales_amt) AS amount,
        rank() OVER (PARTITION BY week_start ORDER BY amount DESC) AS place
    FROM dated_lines
    GROUP BY week_start, item_sk
), moves AS (
    SELECT now.week_start, now.item_sk, IF(before.place > now.place, 'up', 'down') AS direction,
        now.amount::DOUBLE AS sum_amt, now.place AS item_rank, before.place AS prev_rank,
        before.place - now.place AS rank_gain
    FROM ranked now JOIN ranked before ON before.item_sk = now.item_sk AND before.week_start = now.week_start - 7
)
SELECT * FROM moves
WHERE rank_gain != 0
QUALIFY row_number() OVER (PARTITION BY week_start, direction ORDER BY abs(rank_gain) DESC, item_sk) <= 10
