-- uses: described_series, failed_fred_runs, response_entries
SELECT * FROM response_entries
SEMI JOIN described_series USING (run_id, source_name, source_series_id)
ANTI JOIN failed_fred_runs USING (run_id, source_name)
WHERE reason IS NULL
