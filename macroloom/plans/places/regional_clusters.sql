SELECT geography, series_type, count(*) AS series_count,
       avg(location.lat) AS cluster_latitude, avg(location.lon) AS cluster_longitude,
       max(location.lat) AS bbox_north, min(location.lat) AS bbox_south,
       max(location.lon) AS bbox_east, min(location.lon) AS bbox_west
FROM series_metadata
WHERE location.lon + location.lat IS NOT NULL
GROUP BY ALL
