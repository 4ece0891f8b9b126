-- uses: rated_series
SELECT series_id, source_series_id, series_name, latest_date AS last_observation_date,
       age AS days_since_update, frequency, alert_status AS status
FROM rated_series
