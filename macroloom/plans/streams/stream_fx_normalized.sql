-- uses: upsert_observations
WITH quotes AS (
    SELECT series_id, observation_date, value, source_name, source_series_id AS code
    FROM upsert_observations
    JOIN series_metadata USING (series_id)
    JOIN data_sources USING (source_id)
    WHERE regexp_matches(source_series_id, '^(DEX|FX)') AND value <> 0
), anchored AS (
    SELECT *,
           max(1 / value) FILTER (source_name = 'VALET' AND code = 'FXUSDCAD')
               OVER (PARTITION BY observation_date) AS usd_cad_rate_used,
           CASE WHEN code IN ('DEXUSEU', 'DEXUSUK', 'DEXUSAL', 'DEXUSNZ') THEN 'none'
                WHEN code IN ('DEXCAUS', 'DEXJPUS', 'DEXCHUS', 'DEXMXUS', 'FXUSDCAD')
                    THEN 'inverted'
                ELSE if(code ^@ 'FX', 'cross_rate', 'unknown') END AS kind
    FROM quotes
)
SELECT series_id, observation_date,
       CASE WHEN kind = 'cross_rate' THEN value * usd_cad_rate_used
            WHEN kind = 'inverted' OR code IN (
                'DEXINUS', 'DEXKOUS', 'DEXSZUS', 'DEXTHUS',
                'DEXBZUS', 'DEXSFUS', 'DEXVZUS', 'DEXMAUS'
            ) THEN 1 / value
            ELSE value::DOUBLE END AS usd_per_fx,
       kind AS transformation_type, usd_cad_rate_used
FROM anchored
WHERE usd_per_fx IS NOT NULL
