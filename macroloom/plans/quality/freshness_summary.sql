-- uses: data_quality_dashboard
SELECT freshness_status, count(*) AS series_count,
       sum(total_observations)::BIGINT AS total_observations
FROM data_quality_dashboard
GROUP BY freshness_status
