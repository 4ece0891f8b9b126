-- uses: described_series
SELECT response_id, source_name, source_series_id, frequency FROM described_series
