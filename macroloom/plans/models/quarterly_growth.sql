-- uses: yoy_growth_at
SELECT geography, date_trunc('quarter', observation_date)::DATE AS quarter,
       median(growth) FILTER (series_type = 'Macro') AS output_growth,
       median(growth) FILTER (series_type = 'Inflation') AS price_growth,
       median(growth) FILTER (series_type = 'Employment') AS employment_growth
FROM (SELECT *, 100 * yoy_change_absolute / value_year_ago AS growth FROM yoy_growth_at
      WHERE value_year_ago > 0)
JOIN series_metadata USING (series_id)
WHERE geography IS NOT NULL
GROUP BY geography, quarter
HAVING output_growth + price_growth + employment_growth IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY geography) >= 20
