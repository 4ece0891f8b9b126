SELECT series_id, source_series_id, series_name, units, observation_date, value
FROM economic_observations JOIN series_metadata USING (series_id)
WHERE geography = 'USA' AND frequency = 'Q' AND year(observation_date) BETWEEN 2020 AND 2024
