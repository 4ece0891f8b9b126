WITH fred AS (
    SELECT series_id, observation_date, value,
           regexp_extract(source_series_id, '^ATNHPIUS(\d+)A$', 1) AS priced,
           regexp_extract(source_series_id, '^MHI[A-Z][A-Z](\d+)A052NCEN$', 1) AS earned
    FROM economic_observations
    JOIN series_metadata USING (series_id)
    JOIN data_sources USING (source_id)
    WHERE source_name = 'FRED'
)
SELECT price.priced AS county_code, income.series_id AS income_series_id, price.observation_date,
       price.value AS price_index, income.value AS median_income,
       (price.value * 1000000)::HUGEINT / nullif((income.value * 1000000)::HUGEINT, 0)
           AS affordability_ratio
FROM fred price
JOIN fred income ON income.earned = price.priced
    AND income.observation_date = price.observation_date
WHERE price.priced <> '' AND income.value IS NOT NULL
