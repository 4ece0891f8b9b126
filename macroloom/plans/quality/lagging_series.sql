-- uses: rated_series
SELECT source_series_id, latest_date FROM rated_series
WHERE source_name = 'FRED' AND latest_date < DATE '2024-12-30'
