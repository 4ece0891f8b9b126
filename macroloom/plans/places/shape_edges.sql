-- Every edge of every ring and river. Ring 1 is a shell; a river is ring 0 of polygon 0.
WITH polygons AS (
    SELECT region_id, layer, unnest(geom) AS rings, generate_subscripts(geom, 1) AS polygon_no
    FROM boundaries
), lines AS (
    SELECT region_id, layer, polygon_no, generate_subscripts(rings, 1) AS ring_no,
           unnest(rings) AS points
    FROM polygons
    UNION ALL
    SELECT region_id, layer, 0, 0, course FROM boundaries WHERE layer = 'rivers'
), edges AS (
    SELECT * EXCLUDE (points), unnest(points[:-2]) AS a, unnest(points[2:]) AS b FROM lines
)
SELECT * EXCLUDE (a, b), a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2 FROM edges
