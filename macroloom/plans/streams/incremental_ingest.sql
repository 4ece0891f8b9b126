-- uses: described_series, response_entries
WITH known AS (
    SELECT series_id, source_name, source_series_id
    FROM series_metadata JOIN data_sources USING (source_id)
    WHERE source_name IN ('FRED', 'VALET')
), registered AS (
    SELECT source_name, source_series_id FROM known
    UNION SELECT source_name, source_series_id FROM described_series WHERE series_name NOT NULL
), spoilt AS (
    SELECT response_id FROM response_entries WHERE source_name = 'FRED' AND reason NOT NULL
), writes AS (
    SELECT * FROM response_entries
    SEMI JOIN registered USING (source_name, source_series_id)
    ANTI JOIN spoilt USING (response_id)
    WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT * FROM economic_observations JOIN known USING (series_id)
)
SELECT source_name, source_series_id, observation_date, value FROM writes
QUALIFY row_number() OVER (PARTITION BY source_name, source_series_id, observation_date
                           ORDER BY fetched_at DESC NULLS LAST, response_id DESC, position DESC) = 1
