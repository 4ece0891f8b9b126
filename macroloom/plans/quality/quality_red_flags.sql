WITH steps AS (
    SELECT *, lag(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY observation_date)
        AS previous
    FROM economic_observations
), counted AS (
    SELECT series_id, source_series_id,
           count(*) FILTER (series_type = 'FX' AND (value > 10 OR value < 0.1)) AS fx_level,
           count(*) FILTER (2 * abs(value - previous) > abs(previous)) AS jump,
           if(20 * (count(*) - count(value)) > count(*), count(*) - count(value), 0) AS null_share,
           min(DATE '2025-06-30' - observation_date) FILTER (frequency IN ('D', 'B')) AS silent
    FROM steps JOIN series_metadata USING (series_id)
    GROUP BY series_id, source_series_id
)
SELECT * FROM counted UNPIVOT (flag_count FOR flag IN (fx_level, jump, null_share, silent))
WHERE flag_count > if(flag = 'silent', 7, 0)
