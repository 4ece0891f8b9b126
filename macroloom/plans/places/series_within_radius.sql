-- uses: site_distances
SELECT * EXCLUDE (radius_km) FROM site_distances WHERE distance_km <= coalesce(radius_km, 500)
