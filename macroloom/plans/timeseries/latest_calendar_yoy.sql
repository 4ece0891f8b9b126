-- uses: yoy_growth_at
SELECT series_id, series_name, source_series_id, observation_date, current_value, value_year_ago,
       100 * yoy_change_absolute / nullif(value_year_ago, 0) AS yoy_growth_pct
FROM yoy_growth_at JOIN series_metadata USING (series_id)
WHERE current_value IS NOT NULL
QUALIFY observation_date = max(observation_date) OVER (PARTITION BY series_id)
