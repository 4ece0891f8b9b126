-- uses: points_in_regions, yoy_growth_at
SELECT region_id, if(layer = 'us_states', 'USA', 'CAN') AS country_code,
       date_trunc('month', observation_date)::DATE AS month,
       count(DISTINCT series_id) AS series_count,
       avg(rate) AS avg_yoy_pct, min(rate) AS min_yoy_pct, max(rate) AS max_yoy_pct
FROM (SELECT *, 100 * yoy_change_absolute / nullif(value_year_ago, 0) AS rate FROM yoy_growth_at)
JOIN series_metadata USING (series_id)
JOIN points_in_regions USING (series_id)
WHERE series_type = 'Inflation' AND frequency = 'M' AND layer IN ('us_states', 'ca_provinces')
    AND rate IS NOT NULL
GROUP BY ALL
