-- uses: fx_rates_normalized
SELECT series_id, observation_date, source_series_id, usd_per_fx AS current_rate,
       lag(usd_per_fx, 30) OVER (PARTITION BY series_id ORDER BY observation_date) AS value_30d_ago,
       round(100 * (current_rate - value_30d_ago) / value_30d_ago, 2) AS pct_change_30d,
       ['📉 Weakening', '➡️ Stable', '📈 Strengthening'][sign(current_rate - value_30d_ago) + 2]
           AS trend
FROM fx_rates_normalized
WHERE source_series_id IN ('FXEURCAD', 'FXGBPCAD', 'FXJPYCAD', 'FXUSDCAD')
QUALIFY value_30d_ago IS NOT NULL
