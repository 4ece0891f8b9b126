-- uses: loaded_entries
WITH last_writes AS (
    FROM loaded_entries
    QUALIFY row_number() OVER (PARTITION BY source_name, source_series_id, observation_date
                               ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
), before_load AS (
    SELECT source_name, source_series_id, o.*
    FROM economic_observations o
    JOIN series_metadata USING (series_id)
    JOIN data_sources USING (source_id)
)
SELECT source_name, source_series_id, observation_date, coalesce(w.value, o.value) AS value,
       quality_flag,
       if(w.value IS NULL, updated_at, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS updated_at
FROM before_load o FULL JOIN last_writes w USING (source_name, source_series_id, observation_date)
