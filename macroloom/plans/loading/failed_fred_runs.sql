-- uses: described_series, response_entries
SELECT run_id, source_name FROM described_series WHERE series_name IS NULL
UNION
SELECT run_id, source_name
FROM response_entries SEMI JOIN described_series USING (run_id, source_name, source_series_id)
WHERE source_name = 'FRED' AND reason IS NOT NULL
