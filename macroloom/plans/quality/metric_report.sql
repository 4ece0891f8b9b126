-- uses: check_staleness
SELECT 'Series Registered' AS metric, count(*)::VARCHAR AS value FROM series_metadata
UNION ALL
SELECT 'Series With Observations', count(DISTINCT series_id)::VARCHAR FROM economic_observations
UNION ALL
SELECT 'Total Observations', count(*)::VARCHAR FROM economic_observations
UNION ALL
SELECT 'Fresh Series', count(*)::VARCHAR FROM check_staleness WHERE status = '🟢 FRESH'
