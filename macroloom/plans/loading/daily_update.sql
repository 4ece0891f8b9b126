-- uses: series_after_registration, observations_after_load, freshness_limits
WITH ages AS (
    SELECT source_name, source_series_id, count(*) AS row_count,
           DATE '2025-06-30' - max(observation_date) AS age
    FROM observations_after_load GROUP BY ALL
)
SELECT coalesce(['🟢 FRESH', '🟡 WARNING', '🔴 STALE'][
           1 + (age > coalesce(warning_days, 14))::INT + (age > coalesce(stale_days, 30))::INT],
           '⚪ NO DATA') AS freshness_status,
       count(*) AS series_count, sum(coalesce(row_count, 0))::BIGINT AS total_observations
FROM series_after_registration
LEFT JOIN ages USING (source_name, source_series_id)
LEFT JOIN freshness_limits USING (frequency)
WHERE is_active
GROUP BY freshness_status
