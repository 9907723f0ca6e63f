SELECT *, d_date - dayofweek(d_date)::INTEGER AS week_start FROM date_dim
