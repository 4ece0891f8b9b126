-- uses: response_entries
SELECT * EXCLUDE (run_id, reason) FROM response_entries
WHERE source_name = 'VALET' AND reason IS NULL
