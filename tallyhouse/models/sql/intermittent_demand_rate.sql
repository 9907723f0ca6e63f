-- uses: dated_lines
WITH RECURSIVE demands AS (
    SELECT item_sk, warehouse_sk, week_start, sum(quantity)::BIGINT AS qty,
        row_number() OVER (PARTITION BY item_sk, warehouse_sk ORDER BY week_start) AS step
    FROM dated_lines
    WHERE warehouse_sk IS NOT NULL
    GROUP BY item_sk, warehouse_sk, week_start
    HAVING qty > 0
), smoothed AS (
    SELECT *, qty::DOUBLE AS smoothed_size, 1::DOUBLE AS smoothed_interval FROM demands WHERE step = 1
    UNION ALL
    SELECT demands.*, 0.9::DOUBLE * smoothed_size + 0.1::DOUBLE * demands.qty,
        0.9::DOUBLE * smoothed_interval + 0.1::DOUBLE * ((demands.week_start - smoothed.week_start) // 7)
    FROM smoothed JOIN demands USING (item_sk, warehouse_sk)
    WHERE demands.step = smoothed.step + 1
)
SELECT * EXCLUDE (step), smoothed_size / smoothed_interval AS weekly_rate FROM smoothed
