WITH known AS (
    SELECT series_id, observation_date FROM economic_observations WHERE value IS NOT NULL
)
SELECT a.series_id, source_series_id, frequency, a.observation_date AS last_before,
       b.observation_date AS first_after, (first_after - last_before)::INT AS gap_days
FROM known a
ASOF JOIN known b ON a.series_id = b.series_id AND a.observation_date < b.observation_date
JOIN series_metadata s ON s.series_id = a.series_id
WHERE gap_days > MAP {'D': 4, 'B': 4, 'W': 7, 'BW': 14, 'M': 31, 'Q': 92, 'SA': 184, 'A': 366}[
    frequency]
