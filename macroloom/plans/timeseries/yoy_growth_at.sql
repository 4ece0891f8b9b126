SELECT o.series_id, o.observation_date, o.value AS current_value, base.value AS value_year_ago,
       -- Whole thousandths of a percent, then rounded, so that no float decides an exact half.
       round((((o.value - base.value) * 1000000)::HUGEINT * 100000
              // nullif((base.value * 1000000)::HUGEINT, 0)) / 10) / 100 AS yoy_change_pct,
       o.value - base.value AS yoy_change_absolute
FROM economic_observations o
LEFT JOIN economic_observations base ON base.series_id = o.series_id
    AND base.observation_date = (o.observation_date - INTERVAL 1 YEAR)::DATE
