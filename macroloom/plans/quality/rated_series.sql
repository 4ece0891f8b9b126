-- uses: freshness_limits
WITH spans AS (
    SELECT series_id, count(*) AS all_rows, count(value) AS known,
           min(observation_date) AS earliest_date, max(observation_date) AS latest_date
    FROM economic_observations
    GROUP BY series_id
)
SELECT series_metadata.*, source_name, earliest_date, latest_date,
       coalesce(all_rows, 0) AS row_count, coalesce(known, 0) AS value_count,
       coalesce(all_rows - known, 1) AS null_count,
       round((100000 * null_count // coalesce(all_rows, 1)) / 10) / 100 AS null_pct,
       (DATE '2025-06-30' - latest_date)::INT AS age,
       coalesce(warning_days, 14) AS warning_limit, coalesce(stale_days, 30) AS stale_limit,
       ['🟢 FRESH', '🟡 WARNING', '🔴 STALE'] AS ratings,
       coalesce(ratings[1 + (age > warning_limit)::INT + (age > stale_limit)::INT], '⚪ NO DATA')
           AS freshness_status,
       coalesce(ratings[1 + (age > coalesce(alert_warning_days, 14))::INT
                          + (age > coalesce(alert_stale_days, 30))::INT], '⚪ NO DATA')
           AS alert_status
FROM series_metadata
LEFT JOIN data_sources USING (source_id)
LEFT JOIN spans USING (series_id)
LEFT JOIN freshness_limits USING (frequency)
