-- uses: stepwise_weekly_fact
SELECT * EXCLUDE (schedule, step) FROM stepwise_weekly_fact
WHERE schedule = 'incremental' AND step = (SELECT max(run) FROM scheduled_runs WHERE schedule = 'incremental')
