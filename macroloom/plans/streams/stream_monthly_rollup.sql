-- uses: upsert_observations
SELECT series_id, date_trunc('month', observation_date)::DATE AS month, count(*) AS value_count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       arg_max(value, observation_date) AS month_end_value
FROM upsert_observations
WHERE value IS NOT NULL
GROUP BY ALL
