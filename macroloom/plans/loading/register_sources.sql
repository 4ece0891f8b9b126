SELECT source_id, source_name, count(series_id) AS series_count
FROM data_sources LEFT JOIN series_metadata USING (source_id)
GROUP BY ALL
