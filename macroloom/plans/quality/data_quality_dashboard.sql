-- uses: rated_series
SELECT source_name, source_series_id, series_name, frequency, geography,
       row_count AS total_observations, earliest_date, latest_date,
       (latest_date - earliest_date)::INT AS date_span_days, null_count, null_pct,
       age AS days_since_last_update, stale_limit AS max_acceptable_lag_days,
       warning_limit AS warning_threshold_days, freshness_status,
       (latest_date + stale_limit)::TIMESTAMP AT TIME ZONE 'UTC' AS expected_update_by,
       stale_limit - age AS days_until_stale
FROM rated_series
WHERE is_active AND source_name IS NOT NULL
