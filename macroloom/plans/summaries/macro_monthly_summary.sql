SELECT series_id, date_trunc('month', observation_date)::DATE AS month,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       arg_min(value, observation_date) AS month_start_value,
       arg_max(value, observation_date) AS month_end_value,
       avg_value - lag(avg_value) OVER months AS mom_change,
       round(100 * mom_change / nullif(lag(avg_value) OVER months, 0), 2) AS mom_pct
FROM economic_observations
WHERE value IS NOT NULL
GROUP BY series_id, month
WINDOW months AS (PARTITION BY series_id ORDER BY month)
