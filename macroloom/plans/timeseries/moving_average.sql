WITH ends AS (
    SELECT series_id, observation_date FROM economic_observations
    UNION SELECT series_id, DATE '2025-06-30' FROM economic_observations
)
SELECT series_id, observation_date AS window_end,
       count(value) OVER days AS value_count, avg(value) OVER days AS ma_30_day
FROM ends LEFT JOIN economic_observations USING (series_id, observation_date)
WINDOW days AS (PARTITION BY series_id ORDER BY observation_date
                RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
