-- uses: described_series, failed_fred_runs
-- New series may get any unused id, so theirs is null here.
WITH known AS (
    SELECT source_name, source_series_id, series_id, series_name, series_description, frequency,
           units, seasonal_adjustment, geography, is_active, false AS is_new
    FROM series_metadata JOIN data_sources USING (source_id)
)
SELECT * FROM known
UNION ALL
SELECT source_name, source_series_id, NULL, series_name, series_description, frequency,
       units, seasonal_adjustment, geography, true, true
FROM described_series
ANTI JOIN failed_fred_runs USING (run_id, source_name)
ANTI JOIN known USING (source_name, source_series_id)
QUALIFY row_number() OVER (PARTITION BY source_name, source_series_id
                           ORDER BY fetched_at, response_id) = 1
