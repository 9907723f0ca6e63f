-- uses: stepwise_weekly_fact
SELECT * EXCLUDE (schedule, step) FROM stepwise_weekly_fact
WHERE schedule = 'nightly' AND step = (SELECT max(run) FROM scheduled_runs WHERE schedule = 'nightly')
