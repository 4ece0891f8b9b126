SELECT series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC)::INT AS recency,
       observation_date, value, (DATE '2025-06-30' - observation_date)::INT AS days_ago
FROM economic_observations
QUALIFY recency <= 10
