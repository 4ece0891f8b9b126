WITH last_writes AS (
    FROM observation_feed SEMI JOIN series_metadata USING (series_id)
    WHERE observation_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
                               ORDER BY fetched_at DESC, feed_id DESC) = 1
), compared AS (
    SELECT w.series_id, w.value AS new_value, o.value,
           o.observation_date = w.observation_date AS same_day
    FROM last_writes w
    ASOF LEFT JOIN economic_observations o
        ON w.series_id = o.series_id AND w.observation_date <= o.observation_date
)
SELECT series_id, count(*) FILTER (same_day IS NOT TRUE) AS new_count,
       count(*) FILTER (NOT same_day) AS backfill_count,
       count(*) FILTER (same_day AND value IS DISTINCT FROM new_value) AS revised_count,
       count(*) FILTER (same_day AND value IS NOT DISTINCT FROM new_value) AS confirmed_count,
       max(abs(new_value - value)) FILTER (same_day) AS largest_revision
FROM compared
GROUP BY series_id
