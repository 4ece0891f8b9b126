WITH points AS (
    SELECT source_name, radians(avg(location.lon)) AS lon, radians(avg(location.lat)) AS lat
    FROM series_metadata JOIN data_sources USING (source_id)
    WHERE location.lon + location.lat IS NOT NULL
    GROUP BY source_name
)
SELECT a.source_name AS source_a, b.source_name AS source_b,
       2 * 6371.0088 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2
           + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS distance_km
FROM points a JOIN points b ON a.source_name < b.source_name
