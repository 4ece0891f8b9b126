-- uses: fx_daily_summary
SELECT series_id, source_series_id, series_name, day, volatility, daily_change
FROM fx_daily_summary JOIN series_metadata USING (series_id)
WHERE day >= DATE '2025-06-23' AND volatility > 0.005
