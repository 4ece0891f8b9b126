-- US states and Canadian provinces as one layer with common columns.
CREATE OR REPLACE TEMPORARY VIEW admin_1_boundaries AS
SELECT region_id, try_element_at($country_of_layer, layer) AS country_code,
       if(layer = $states, name, prname) AS admin_1_name,
       if(layer = $states, statefp, pruid) AS admin_1_code, geom
FROM stored_boundaries WHERE layer IN ($states, $provinces);
