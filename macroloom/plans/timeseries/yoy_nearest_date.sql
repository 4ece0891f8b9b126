WITH known AS (
    SELECT series_id, observation_date, value FROM economic_observations WHERE value IS NOT NULL
), tries AS (
    SELECT *, (observation_date - INTERVAL 1 YEAR)::DATE + shift::INT AS wanted
    FROM known, range(-7, 8) shifts(shift)
)
SELECT t.series_id, t.observation_date, t.value AS current_value,
       base.observation_date AS base_date, base.value AS base_value,
       round((((t.value - base.value) * 1000000)::HUGEINT * 100000
              // nullif((base.value * 1000000)::HUGEINT, 0)) / 10) / 100 AS yoy_change_pct
FROM tries t LEFT JOIN known base ON base.series_id = t.series_id AND base.observation_date = wanted
QUALIFY row_number() OVER (PARTITION BY t.series_id, t.observation_date
                           ORDER BY base.value IS NULL, abs(shift), shift) = 1
