SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY observation_date) AS line_no,
       observation_date, value
FROM economic_observations
