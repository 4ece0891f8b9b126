-- uses: shape_edges, located_points
-- A shape, and a region whose border it meets or that holds one of its corners.
WITH boxed AS (
    SELECT *, least(x1, x2) AS west, greatest(x1, x2) AS east,
           least(y1, y2) AS south, greatest(y1, y2) AS north,
           unnest(generate_series(floor(least(y1, y2) * 50)::INT,
                                  floor(greatest(y1, y2) * 50)::INT)) AS strip
    FROM shape_edges
)
SELECT a.region_id AS shape_id, b.region_id
FROM boxed a JOIN boxed b USING (strip)
WHERE b.ring_no > 0
    AND a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
    AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
    AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
UNION
SELECT owner, region_id FROM located_points WHERE kind = 'shape'
