-- uses: buyer_totals
SELECT customer_sk, recency_days, n_orders, amount::DOUBLE AS sum_amt,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS m_score
FROM buyer_totals
