-- uses: data_quality_dashboard, macro_indicators_latest, fx_rates_normalized
SELECT source_name, source_series_id, total_observations, d.latest_date, freshness_status,
       latest_value, yoy_growth_pct, count(observation_date) AS fx_rate_count,
       last(usd_per_fx ORDER BY observation_date) AS latest_usd_per_fx
FROM data_quality_dashboard d
LEFT JOIN macro_indicators_latest USING (source_name, source_series_id)
LEFT JOIN fx_rates_normalized USING (source_name, source_series_id)
GROUP BY ALL
