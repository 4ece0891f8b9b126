-- uses: region_centroids, housing_affordability
WITH newest AS (
    SELECT county_code AS geoid, observation_date, affordability_ratio FROM housing_affordability
    WHERE affordability_ratio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY county_code
                               ORDER BY observation_date DESC, income_series_id) = 1
)
SELECT region_id, geoid, name, statefp, longitude, latitude, observation_date, affordability_ratio,
       if(affordability_ratio IS NULL, NULL, dense_rank() OVER (
           PARTITION BY statefp ORDER BY affordability_ratio DESC NULLS LAST))::INT AS state_rank
FROM region_centroids
JOIN (SELECT region_id, name, statefp FROM boundaries) USING (region_id)
LEFT JOIN newest USING (geoid)
WHERE layer = 'us_counties' AND longitude IS NOT NULL
