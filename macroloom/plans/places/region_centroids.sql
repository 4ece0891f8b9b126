-- uses: shape_edges
WITH rings AS (
    SELECT region_id, sum(x1 * y2 - x2 * y1) AS doubled,
           if(ring_no = 1, 1, -1) * abs(doubled) AS weight,
           sum((x1 + x2) * (x1 * y2 - x2 * y1)) / nullif(3 * doubled, 0) AS x,
           sum((y1 + y2) * (x1 * y2 - x2 * y1)) / nullif(3 * doubled, 0) AS y
    FROM shape_edges
    GROUP BY region_id, polygon_no, ring_no
)
SELECT region_id, layer, geoid, sum(weight * x) / nullif(sum(weight), 0) AS longitude,
       sum(weight * y) / nullif(sum(weight), 0) AS latitude
FROM boundaries LEFT JOIN rings USING (region_id)
WHERE geom IS NOT NULL
GROUP BY ALL
