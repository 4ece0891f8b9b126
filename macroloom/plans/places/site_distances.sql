SELECT request_id, radius_km, series_id, source_series_id, series_name,
       2 * 6371.0088 * asin(least(1, sqrt(
           sin(radians(location.lat - lat) / 2) ** 2 + cos(radians(lat))
           * cos(radians(location.lat)) * sin(radians(location.lon - lon) / 2) ** 2
       ))) AS distance_km
FROM search_requests, series_metadata
WHERE lon + lat + location.lon + location.lat IS NOT NULL
