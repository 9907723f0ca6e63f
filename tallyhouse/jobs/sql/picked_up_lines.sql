-- uses: usable_lines, scheduled_runs
-- A line is picked up by the first run that sees it, unless an earlier run has already stored a later day.
WITH spans AS (
    SELECT *, lag(run_at, 1, '-infinity'::TIMESTAMP) OVER (PARTITION BY schedule ORDER BY run) AS previous_run_at
    FROM scheduled_runs
), marks AS (
    SELECT *, (SELECT coalesce(max(sold_date_sk), 0) FROM usable_lines WHERE loaded_at < previous_run_at) AS mark
    FROM spans
)
SELECT schedule, run AS first_run, usable_lines.*
FROM usable_lines JOIN marks ON loaded_at >= previous_run_at AND loaded_at < run_at AND sold_date_sk >= mark
