-- uses: rated_series
SELECT series_id, series_name, source_series_id, value_count AS total_observations,
       earliest_date AS first_observation, latest_date AS last_observation,
       age AS days_since_update,
       ['fresh', 'recent', 'stale', 'very_stale'][
           coalesce(1 + (age > 7)::INT + (age > 30)::INT + (age > 90)::INT, 4)] AS freshness_status,
       null_pct AS null_percentage
FROM rated_series
