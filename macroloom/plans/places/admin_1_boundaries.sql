SELECT region_id, 'USA' AS country_code, name AS admin_1_name, statefp AS admin_1_code, geom
FROM boundaries WHERE layer = 'us_states'
UNION ALL
SELECT region_id, 'CAN', prname, pruid, geom FROM boundaries WHERE layer = 'ca_provinces'
