-- uses: shape_contacts
SELECT shape_id AS river_id, river.name AS river_name, region.region_id, region.layer, region.geoid
FROM shape_contacts c
JOIN boundaries river ON river.region_id = shape_id AND river.layer = 'rivers'
JOIN boundaries region ON region.region_id = c.region_id
