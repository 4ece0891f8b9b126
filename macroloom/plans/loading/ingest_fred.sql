-- uses: observations_after_load
SELECT * EXCLUDE (source_name) FROM observations_after_load WHERE source_name = 'FRED'
