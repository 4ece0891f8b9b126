-- uses: indicator_growth
SELECT * EXCLUDE (series_id) FROM indicator_growth
