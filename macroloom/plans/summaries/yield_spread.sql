WITH weekly AS (
    SELECT source_series_id, date_trunc('week', observation_date)::DATE AS week, avg(value) AS rate
    FROM economic_observations
    JOIN series_metadata USING (series_id)
    JOIN data_sources USING (source_id)
    WHERE source_name = 'FRED' AND value IS NOT NULL
    GROUP BY ALL
)
SELECT bond.source_series_id, week, policy.rate AS fed_rate, bond.rate AS treasury_rate,
       bond.rate - policy.rate AS yield_spread_bps
FROM weekly bond JOIN weekly policy USING (week)
WHERE bond.source_series_id LIKE 'DGS%' AND policy.source_series_id = 'FEDFUNDS'
    AND week >= DATE '2025-04-07'
