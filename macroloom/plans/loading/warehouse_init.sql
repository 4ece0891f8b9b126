SELECT source_name, year(observation_date)::INT AS year, count(DISTINCT series_id) AS series_count,
       count(series_id) AS observation_count, count(value) AS value_count,
       min(observation_date) AS first_date, max(observation_date) AS last_date
FROM economic_observations
JOIN series_metadata USING (series_id)
RIGHT JOIN data_sources USING (source_id)
GROUP BY ALL
