-- uses: series_after_registration
WITH registered AS (
    SELECT source_id, source_series_id, series_type FROM series_metadata
    UNION ALL
    SELECT min(source_id), source_series_id, NULL
    FROM series_after_registration JOIN data_sources USING (source_name)
    WHERE is_new
    GROUP BY source_name, source_series_id
), matched AS (
    SELECT *,
           CASE WHEN regexp_matches(source_series_id, '^(DEX|FX)') THEN 'FX'
                WHEN regexp_matches(source_series_id, '^(DGS|DFF|FEDFUNDS|MORTGAGE|V12253)')
                    THEN 'Interest Rate'
                WHEN regexp_matches(source_series_id, '^(CPI|PCEPI)') THEN 'Inflation'
                WHEN regexp_matches(source_series_id, '^GDP') THEN 'Macro'
                WHEN regexp_matches(source_series_id, '^(ATNHPIUS|MHI)') THEN 'Housing'
           END AS inferred
    FROM registered
)
SELECT source_id, source_series_id, coalesce(matched.series_type, inferred) AS series_type,
       CASE WHEN matched.series_type NOT NULL THEN 'kept'
            WHEN inferred NOT NULL THEN 'assigned' ELSE 'untyped' END AS action
FROM matched
