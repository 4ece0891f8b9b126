-- uses: upsert_observations
WITH seen AS (
    SELECT series_id, observation_date, value FROM upsert_observations
    WHERE observation_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-31'
    UNION ALL
    SELECT series_id, observation_date, value FROM economic_observations
    WHERE observation_date NOT BETWEEN DATE '2025-01-01' AND DATE '2025-05-31'
)
SELECT series_id, date_trunc('month', observation_date)::DATE AS month, count(*) AS value_count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM seen
WHERE value IS NOT NULL
GROUP BY ALL
