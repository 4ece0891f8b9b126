-- uses: located_points
SELECT owner AS series_id, region_id, layer, geoid
FROM located_points JOIN boundaries USING (region_id)
WHERE kind = 'series' AND NOT on_border
