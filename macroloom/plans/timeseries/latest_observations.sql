SELECT series_id, source_series_id, series_name, observation_date, value, quality_flag
FROM economic_observations LEFT JOIN series_metadata USING (series_id)
QUALIFY observation_date = max(observation_date) OVER (PARTITION BY series_id)
