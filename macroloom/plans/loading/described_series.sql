-- uses: fred_series_metadata, valet_series_metadata
SELECT * FROM (FROM fred_series_metadata UNION ALL FROM valet_series_metadata)
JOIN (SELECT DISTINCT response_id, run_id FROM provider_responses) USING (response_id)
