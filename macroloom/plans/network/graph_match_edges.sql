SELECT link_id, a.series_name AS source_name, strength, lag_months,
       b.series_name AS target_name, b.series_type AS target_type
FROM indicator_links
JOIN series_metadata a ON a.series_id = src_series_id
JOIN series_metadata b ON b.series_id = dst_series_id
WHERE link_type = 'INFLUENCES' AND strength > 0.7
