SELECT series_id, date_trunc('week', observation_date)::DATE AS week, count(*) AS value_count,
       avg(value) AS avg_rate, arg_max(value, observation_date) AS week_end_rate
FROM economic_observations JOIN series_metadata USING (series_id)
WHERE series_type = 'Interest Rate' AND value IS NOT NULL
GROUP BY ALL
