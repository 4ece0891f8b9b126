WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC) - 1 AS back
    FROM economic_observations
)
SELECT s.series_id, source_name, source_series_id, series_name, frequency, units, geography,
       latest.observation_date AS latest_date, latest.value AS latest_value,
       base.value AS value_1y_ago,
       -- Whole thousandths of a percent, then rounded, so that no float decides an exact half.
       round((((latest.value - base.value) * 1000000)::HUGEINT * 100000
              // nullif((base.value * 1000000)::HUGEINT, 0)) / 10) / 100 AS yoy_growth_pct,
       round(latest.value - base.value, 2)::DOUBLE AS yoy_change_absolute
FROM series_metadata s
JOIN data_sources USING (source_id)
JOIN numbered latest ON latest.series_id = s.series_id AND latest.back = 0
LEFT JOIN numbered base ON base.series_id = s.series_id AND base.back = coalesce(
    MAP {'D': 365, 'B': 252, 'W': 52, 'M': 12, 'Q': 4, 'A': 1}[frequency], 12)
WHERE is_active
