WITH months AS (
    SELECT series_id, date_trunc('month', observation_date)::DATE AS month, avg(value) AS value
    FROM economic_observations JOIN series_metadata USING (series_id)
    WHERE frequency = 'M' AND coalesce(seasonal_adjustment, 'NSA') = 'NSA' AND value IS NOT NULL
    GROUP BY ALL
), trends AS (
    SELECT a.series_id, a.month, a.value, month(a.month) AS season,
           if(count(*) = 13,
              sum(b.value / if(abs(datediff('month', a.month, b.month)) = 6, 24, 12)),
              NULL) AS trend
    FROM months a
    JOIN months b ON b.series_id = a.series_id AND abs(datediff('month', a.month, b.month)) <= 6
    GROUP BY ALL
), effects AS (
    SELECT series_id, season, avg(value - trend) AS effect,
           effect - avg(effect) OVER (PARTITION BY series_id) AS seasonal
    FROM trends
    GROUP BY series_id, season
    QUALIFY count(effect) OVER (PARTITION BY series_id) = 12
)
SELECT series_id, month, value, trend, seasonal, value - seasonal AS adjusted_value
FROM trends JOIN effects USING (series_id, season)
