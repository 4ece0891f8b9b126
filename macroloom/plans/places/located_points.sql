-- uses: shape_edges
-- The regions that hold each series, and the westernmost corner of each ring and river.
WITH points AS (
    SELECT 'series' AS kind, series_id AS owner, location.lon AS x, location.lat AS y
    FROM series_metadata
    UNION
    SELECT 'shape', region_id, min(x1), arg_min(y1, x1) FROM shape_edges
    GROUP BY region_id, polygon_no, ring_no
), rings AS (
    SELECT points.*, region_id, polygon_no, ring_no,
           count(*) FILTER ((y1 > y) <> (y2 > y)
                            AND x < x1 + (y - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 1
               AS inside,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_edge
    FROM points JOIN shape_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE ring_no > 0
    GROUP BY ALL
), polygons AS (
    SELECT kind, owner, x, y, region_id, polygon_no, bool_or(on_edge) AS on_edge,
           bool_or(inside AND ring_no = 1) AND NOT bool_or(inside AND ring_no > 1) AS inside
    FROM rings
    GROUP BY ALL
)
SELECT kind, owner, x, y, region_id, bool_or(on_edge) AS on_border FROM polygons
WHERE inside OR on_edge
GROUP BY ALL
