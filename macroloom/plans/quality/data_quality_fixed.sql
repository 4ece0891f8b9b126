-- uses: rated_series
SELECT source_name, source_series_id, series_name, frequency, geography,
       row_count AS total_observations, earliest_date, latest_date, age AS days_since_last_update,
       coalesce(['FRESH', 'WARNING', 'STALE'][1 + (age > 30)::INT + (age > 90)::INT], 'NO DATA')
           AS freshness_status
FROM rated_series
WHERE source_name IS NOT NULL
