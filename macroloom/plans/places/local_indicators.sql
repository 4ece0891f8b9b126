-- uses: region_centroids, latest_observations
-- Every region's centre against every located series.
WITH pairs AS (
    SELECT region_id, series_id, source_series_id,
           2 * 6371.0088 * asin(least(1, sqrt(
               pow(sin(radians(location.lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(location.lat))
                   * pow(sin(radians(location.lon - longitude) / 2), 2)))) AS distance_km
    FROM region_centroids, series_metadata
    WHERE latitude IS NOT NULL AND location.lon IS NOT NULL AND location.lat IS NOT NULL
)
SELECT region_id,
       (row_number() OVER (PARTITION BY region_id ORDER BY distance_km, series_id))::INTEGER AS rank,
       series_id, pairs.source_series_id, distance_km,
       observation_date AS latest_date, value AS latest_value
FROM pairs LEFT JOIN latest_observations USING (series_id)
QUALIFY rank <= 10
