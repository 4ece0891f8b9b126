WITH conventions(code, method, description) AS (
    VALUES ('DEXUSEU', 'none', 'USD per EUR'),
           ('DEXUSUK', 'none', 'USD per GBP'),
           ('DEXUSAL', 'none', 'USD per AUD'),
           ('DEXUSNZ', 'none', 'USD per NZD'),
           ('DEXCAUS', 'inverted', 'USD per CAD (FRED)'),
           ('DEXJPUS', 'inverted', 'USD per 100 JPY (FRED)'),
           ('DEXCHUS', 'inverted', 'USD per CHF (FRED)'),
           ('DEXMXUS', 'inverted', 'USD per MXN (FRED)'),
           ('FXUSDCAD', 'inverted', 'USD per CAD (Bank of Canada)'),
           ('FXEURCAD', 'cross_rate', 'USD per EUR (via CAD cross-rate)'),
           ('FXGBPCAD', 'cross_rate', 'USD per GBP (via CAD cross-rate)'),
           ('FXJPYCAD', 'cross_rate', 'USD per 100 JPY (via CAD cross-rate)'),
           ('FXCHFCAD', 'cross_rate', 'USD per CHF (via CAD cross-rate)'),
           ('FXAUDCAD', 'cross_rate', 'USD per AUD (via CAD cross-rate)')
), quotes AS (
    SELECT observation_date, source_series_id, series_id, source_name, value, geography,
           description,
           coalesce(method, if(source_series_id LIKE 'FX%', 'cross_rate', 'unknown')) AS kind,
           -- Whole millionths divide without a first rounding, so equal fractions stay equal.
           (value * 1000000)::HUGEINT::DOUBLE AS millionths
    FROM economic_observations
    JOIN series_metadata USING (series_id)
    JOIN data_sources USING (source_id)
    LEFT JOIN conventions ON code = source_series_id
    WHERE regexp_matches(source_series_id, '^(DEX|FX)') AND value <> 0
), anchors AS (
    SELECT observation_date, millionths AS anchor FROM quotes
    WHERE source_name = 'VALET' AND source_series_id = 'FXUSDCAD'
)
SELECT observation_date, source_series_id, series_id, source_name, value AS raw_value, geography,
       CASE WHEN kind = 'cross_rate' THEN millionths / anchor
            WHEN kind = 'inverted' OR source_series_id IN (
                'DEXINUS', 'DEXKOUS', 'DEXSZUS', 'DEXTHUS',
                'DEXBZUS', 'DEXSFUS', 'DEXVZUS', 'DEXMAUS'
            ) THEN 1000000 / millionths
            ELSE value::DOUBLE END AS usd_per_fx,
       kind AS transformation_type,
       coalesce(description, 'USD per ' || source_series_id[3:]) AS rate_description,
       1000000 / anchor AS usd_cad_rate_used, value AS original_raw_value
FROM quotes LEFT JOIN anchors USING (observation_date)
WHERE kind <> 'cross_rate' OR anchor IS NOT NULL
