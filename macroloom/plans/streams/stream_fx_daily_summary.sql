WITH quotes AS (
    SELECT series_id, quoted_at, value
    FROM observation_feed JOIN series_metadata USING (series_id)
    WHERE series_type = 'FX' AND fetched_at <= quoted_at + INTERVAL 168 HOURS
    QUALIFY row_number() OVER (PARTITION BY series_id, quoted_at
                               ORDER BY fetched_at DESC, feed_id DESC) = 1
)
SELECT series_id, (quoted_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS quote_count,
       avg(value) AS avg_rate, min(value) AS min_rate, max(value) AS max_rate,
       stddev_samp(value) AS volatility,
       arg_min(value, quoted_at) AS open_rate, arg_max(value, quoted_at) AS close_rate
FROM quotes
WHERE value IS NOT NULL
GROUP BY ALL
