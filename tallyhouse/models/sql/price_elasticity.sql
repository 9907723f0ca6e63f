-- uses: dated_lines
WITH weeks AS (
    SELECT item_sk, yr_num, wk_num, sum(quantity) AS qty, (sum(sales_amt) * 100)::HUGEINT AS cents
    FROM dated_lines
    WHERE quantity > 0 AND sales_price > 0
    GROUP BY ALL
), centred AS (
    SELECT item_sk, ln(qty) - avg(ln(qty)) OVER item AS y, ln(cents / qty) - avg(ln(cents / qty)) OVER item AS x
    FROM weeks
    WHERE item_sk IN (SELECT item_sk FROM weeks a JOIN weeks b USING (item_sk) WHERE a.cents * b.qty != b.cents * a.qty)
    WINDOW item AS (PARTITION BY item_sk)
)
SELECT i_category, count(DISTINCT item_sk) AS n_items, count(*) AS n_obs, sum(x * y) / sum(x * x) AS elasticity
FROM centred LEFT JOIN item_dim ON item_sk = i_item_sk
GROUP BY ALL
