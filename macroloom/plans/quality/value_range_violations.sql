SELECT series_id, source_series_id, observation_date, rule, value
FROM economic_observations
JOIN series_metadata USING (series_id)
LEFT JOIN data_sources USING (source_id),
LATERAL (
    VALUES ('yield_below_floor', source_name = 'FRED' AND source_series_id ^@ 'DGS' AND value < -5),
           ('fx_not_positive', regexp_matches(source_series_id, '^(DEX|FX)') AND value <= 0),
           ('usd_cad_out_of_range', source_series_id = 'FXUSDCAD' AND (value <= 0.5 OR value >= 2))
) rules(rule, broken)
WHERE broken
