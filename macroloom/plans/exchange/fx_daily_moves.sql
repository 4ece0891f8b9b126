-- uses: fx_rates_normalized
SELECT series_id, source_series_id, observation_date, usd_per_fx,
       lag(usd_per_fx) OVER (PARTITION BY series_id ORDER BY observation_date) AS previous_rate,
       100 * abs(usd_per_fx - previous_rate) / previous_rate AS move_pct
FROM fx_rates_normalized
QUALIFY previous_rate IS NOT NULL
