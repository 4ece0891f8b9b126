-- uses: fx_rates_normalized
SELECT observation_date, direct.usd_per_fx AS eur_usd_direct, crossed.usd_per_fx AS eur_usd_via_cad,
       abs(direct.usd_per_fx - crossed.usd_per_fx) AS difference
FROM (FROM fx_rates_normalized WHERE source_name = 'FRED' AND source_series_id = 'DEXUSEU') direct
FULL JOIN (FROM fx_rates_normalized WHERE source_name = 'VALET' AND source_series_id = 'FXEURCAD')
    crossed USING (observation_date)
WHERE observation_date >= DATE '2024-10-01'
