-- uses: distinct_responses, response_entries
SELECT response_id, position, source_name, source_series_id, reason FROM response_entries
WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, 0, source_name, source_series_id, 'bad_body' FROM distinct_responses
WHERE source_name IN ('FRED', 'VALET') AND endpoint = 'observations' AND http_status = 200
    AND document IS NULL
