-- uses: sales_rows
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_sk) AS item_orders
    FROM (SELECT DISTINCT channel, order_number, item_sk FROM sales_rows WHERE quantity > 0)
), pairs AS (
    SELECT a.item_sk AS item_a, b.item_sk AS item_b, count(*) AS n_orders, a.item_orders AS orders_a,
        b.item_orders AS orders_b
    FROM members a JOIN members b USING (channel, order_number)
    WHERE a.item_sk < b.item_sk
    GROUP BY ALL
    HAVING n_orders >= 3
)
SELECT *, n_orders::DOUBLE * (SELECT count(DISTINCT (channel, order_number)) FROM members) / orders_a / orders_b AS lift
FROM pairs
