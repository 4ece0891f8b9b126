SELECT * FROM indicator_links
WHERE src_series_id IN (SELECT series_id FROM series_metadata)
    AND dst_series_id IN (SELECT series_id FROM series_metadata)
