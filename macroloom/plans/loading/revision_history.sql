WITH deliveries AS (
    SELECT DISTINCT series_id, observation_date, fetched_at, feed_id, value
    FROM observation_feed SEMI JOIN series_metadata USING (series_id)
    WHERE observation_date IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS opens
    FROM deliveries
    WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY fetched_at, feed_id)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY series_id, observation_date
                                     ORDER BY fetched_at, feed_id))::INT AS version_no
    FROM marked
), versions AS (
    SELECT series_id, observation_date, version_no, value, max(feed_id) FILTER (opens) AS feed_id,
           min(fetched_at) AS valid_from, count(*) AS delivery_count
    FROM numbered GROUP BY ALL
)
SELECT series_id, observation_date, version_no, value, feed_id, valid_from,
       lead(valid_from) OVER v AS valid_to, delivery_count,
       (value - lag(value) OVER v)::DECIMAL(21, 6) AS revision
FROM versions
WINDOW v AS (PARTITION BY series_id, observation_date ORDER BY version_no)
