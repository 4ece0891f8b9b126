SELECT count(DISTINCT series_id) AS series_count, count(*) AS observation_count
FROM economic_observations
