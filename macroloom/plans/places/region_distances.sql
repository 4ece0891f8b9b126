-- uses: region_centroids
WITH centres AS (
    SELECT region_id, layer, radians(longitude) AS lon, radians(latitude) AS lat
    FROM region_centroids
    WHERE layer IN ('us_states', 'ca_provinces') AND longitude IS NOT NULL
)
SELECT a.region_id AS region_a, b.region_id AS region_b, a.layer <> b.layer AS cross_border,
       2 * 6371.0088 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2
           + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS distance_km
FROM centres a JOIN centres b ON a.region_id < b.region_id
