-- uses: registered_links
WITH RECURSIVE strong AS (
    FROM registered_links WHERE link_type = 'INFLUENCES' AND strength > 0.7 AND strength <= 1
), walks(series_id, hops, product) AS (
    SELECT series_id, 0, 1::DOUBLE FROM series_metadata JOIN data_sources USING (source_id)
    WHERE source_name = 'FRED' AND source_series_id = 'FEDFUNDS'
    UNION ALL
    SELECT dst_series_id, hops + 1, max(product * strength)
    FROM walks JOIN strong ON src_series_id = series_id
    WHERE hops < (SELECT count(DISTINCT dst_series_id) FROM strong)
    GROUP BY ALL
)
SELECT series_id, min(hops) AS hops, max(product) AS path_strength FROM walks GROUP BY series_id
