-- uses: rated_series
SELECT series_id, source_name, source_series_id, series_name, frequency, units, geography,
       is_active, row_count AS observation_count, earliest_date, latest_date
FROM rated_series
