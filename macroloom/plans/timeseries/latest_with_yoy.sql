-- uses: yoy_growth_at
SELECT series_id, source_series_id, series_name, series_type, observation_date,
       current_value AS latest_value, yoy_change_pct
FROM yoy_growth_at JOIN series_metadata USING (series_id)
WHERE series_type IN ('FX', 'Macro')
QUALIFY observation_date = max(observation_date) OVER (PARTITION BY series_id)
