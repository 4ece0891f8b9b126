SELECT series_id, series_name AS name, geography FROM series_metadata
WHERE series_type = 'FX'
ORDER BY series_id
LIMIT 10
