-- uses: fx_rates_normalized
SELECT observation_date, count(*) AS currency_count, avg(usd_per_fx) AS avg_usd_per_fx,
       stddev_samp(usd_per_fx) AS volatility
FROM fx_rates_normalized
WHERE year(observation_date) >= 2024 AND source_series_id IN ('FXEURCAD', 'FXGBPCAD', 'FXJPYCAD')
GROUP BY ALL
