SELECT *, year(observation_date)::INT AS year FROM economic_observations
WHERE year(observation_date) BETWEEN 2020 AND 2024
