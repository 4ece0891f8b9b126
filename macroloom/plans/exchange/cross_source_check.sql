-- uses: fx_rates_normalized
WITH newest AS (
    FROM fx_rates_normalized
    QUALIFY observation_date = max(observation_date) OVER (PARTITION BY series_id)
), pairs(fred_code, valet_code) AS (
    VALUES ('DEXCAUS', 'FXUSDCAD'), ('DEXUSEU', 'FXEURCAD'),
           ('DEXUSUK', 'FXGBPCAD'), ('DEXJPUS', 'FXJPYCAD')
)
SELECT fred_code, valet_code, f.observation_date AS fred_date, v.observation_date AS valet_date,
       f.usd_per_fx AS fred_rate, v.usd_per_fx AS valet_rate,
       100 * abs(fred_rate - valet_rate) / fred_rate AS diff_pct, diff_pct < 2 AS consistent
FROM pairs
JOIN newest f ON f.source_name = 'FRED' AND f.source_series_id = fred_code
JOIN newest v ON v.source_name = 'VALET' AND v.source_series_id = valet_code
