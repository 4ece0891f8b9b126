SELECT series_id, observation_date, series_name, source_series_id, value AS original_rate,
       if(series_name LIKE 'FX%CAD' AND NOT contains(series_name, 'USD'),
          1 / nullif(value, 0), value::DOUBLE) AS usd_rate
FROM economic_observations JOIN series_metadata USING (series_id)
WHERE series_type = 'FX' AND value IS NOT NULL
