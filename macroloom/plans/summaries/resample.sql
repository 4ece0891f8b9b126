WITH placed AS (
    SELECT *, 'month' AS width, date_trunc('month', observation_date)::DATE AS bucket_start
    FROM economic_observations
    UNION ALL
    SELECT *, '7 days', date_trunc('week', observation_date)::DATE FROM economic_observations
)
SELECT series_id, width, bucket_start, count(*) AS row_count, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS volatility
FROM placed
GROUP BY ALL
