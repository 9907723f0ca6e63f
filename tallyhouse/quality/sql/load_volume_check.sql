-- uses: sales_rows
WITH loads AS (
    SELECT channel, loaded_at::DATE AS load_date, count(*) AS loaded FROM sales_rows GROUP BY ALL
), nights AS (
    SELECT channel,
        unnest(generate_series(min(load_date), (SELECT max(load_date) FROM loads), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads
    GROUP BY channel
), volumes AS (
    SELECT channel, load_date, coalesce(loaded, 0) AS n_rows FROM nights LEFT JOIN loads USING (channel, load_date)
), compared AS (
    SELECT *, (
        SELECT list_median(list(loaded::DOUBLE ORDER BY earlier.load_date DESC)[:4]) FROM loads earlier
        WHERE earlier.channel = volumes.channel AND earlier.load_date < volumes.load_date
            AND dayofweek(earlier.load_date) = dayofweek(volumes.load_date)
    ) AS usual_rows
    FROM volumes
)
SELECT *, CASE
    WHEN n_rows = 0 THEN 'missing'
    WHEN n_rows < usual_rows / 2 THEN 'low'
    WHEN n_rows > usual_rows * 2 THEN 'high'
    ELSE 'ok'
END AS status
FROM compared
