SELECT series_id, series_name, observation_date, value,
       lag(value) OVER (PARTITION BY series_id ORDER BY observation_date) AS prev_value
FROM economic_observations JOIN series_metadata USING (series_id)
WHERE observation_date >= DATE '2025-05-31'
