SELECT geography, count(*) AS series_count,
       list_sort(list_distinct(list(series_type))) AS series_types
FROM series_metadata
GROUP BY geography
