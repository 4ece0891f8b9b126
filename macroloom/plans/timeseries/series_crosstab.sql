SELECT observation_date,
       max(value) FILTER (name = 'FRED GDP') AS gdp,
       max(value) FILTER (name = 'FRED UNRATE') AS unrate,
       max(value) FILTER (name = 'FRED CPIAUCSL') AS cpiaucsl,
       max(value) FILTER (name = 'FRED FEDFUNDS') AS fedfunds,
       max(value) FILTER (name = 'FRED DGS10') AS dgs10,
       max(value) FILTER (name = 'VALET FXUSDCAD') AS fxusdcad
FROM economic_observations
JOIN (SELECT series_id, source_name || ' ' || source_series_id AS name
      FROM series_metadata JOIN data_sources USING (source_id)) USING (series_id)
WHERE name IN ('FRED GDP', 'FRED UNRATE', 'FRED CPIAUCSL', 'FRED FEDFUNDS', 'FRED DGS10',
               'VALET FXUSDCAD')
GROUP BY observation_date
