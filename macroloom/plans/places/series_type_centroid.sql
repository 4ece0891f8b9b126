SELECT series_type, count(*) AS series_count,
       avg(location.lat) AS centroid_latitude, avg(location.lon) AS centroid_longitude,
       list_sort(list_distinct(list(geography))) AS geography_list
FROM series_metadata
WHERE series_type IS NOT NULL AND location.lon + location.lat IS NOT NULL
GROUP BY series_type
