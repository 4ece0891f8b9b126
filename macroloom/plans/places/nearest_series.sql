-- uses: site_distances
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY distance_km, series_id)::INT AS rank,
       series_id, source_series_id, distance_km
FROM site_distances
QUALIFY rank <= 10
