-- uses: usable_lines, calendar_days
SELECT * FROM usable_lines JOIN calendar_days ON sold_date_sk = d_date_sk
