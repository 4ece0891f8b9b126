-- uses: rated_series, yoy_growth_at, moving_average
SELECT source_name, source_series_id, latest_date, current_value AS latest_value,
       freshness_status, yoy_change_pct, ma_30_day
FROM rated_series s
JOIN yoy_growth_at g ON g.series_id = s.series_id AND observation_date = latest_date
JOIN moving_average m ON m.series_id = s.series_id AND window_end = latest_date
WHERE is_active AND source_name IS NOT NULL
