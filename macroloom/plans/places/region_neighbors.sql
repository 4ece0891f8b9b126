-- uses: shape_contacts
SELECT DISTINCT least(a.region_id, b.region_id) AS region_a,
       greatest(a.region_id, b.region_id) AS region_b, a.layer <> b.layer AS cross_border
FROM shape_contacts c
JOIN boundaries a ON a.region_id = shape_id AND a.layer IN ('us_counties', 'ca_provinces')
JOIN boundaries b ON b.region_id = c.region_id AND b.layer IN ('us_counties', 'ca_provinces')
WHERE a.region_id <> b.region_id
