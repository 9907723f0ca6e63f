-- uses: weekly_fact
SELECT * REPLACE (sum_amt_wk::DOUBLE AS sum_amt_wk, sum_profit_wk::DOUBLE AS sum_profit_wk) FROM weekly_fact
