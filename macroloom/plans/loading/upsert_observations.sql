WITH last_writes AS (
    FROM observation_feed SEMI JOIN series_metadata USING (series_id)
    WHERE observation_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
                               ORDER BY fetched_at DESC, feed_id DESC) = 1
)
SELECT series_id, observation_date, if(feed_id IS NULL, o.value, w.value) AS value, quality_flag,
       if(o.series_id IS NULL, TIMESTAMPTZ '2025-07-01 00:00:00+00', created_at) AS created_at,
       if(feed_id IS NULL, updated_at, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS updated_at
FROM economic_observations o FULL JOIN last_writes w USING (series_id, observation_date)
