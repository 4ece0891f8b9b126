-- uses: registered_links
WITH RECURSIVE both_ways AS (
    SELECT unnest([src_series_id, dst_series_id]) AS here,
           unnest([dst_series_id, src_series_id]) AS there
    FROM registered_links
    WHERE link_type = 'CORRELATES_WITH' AND abs(correlation) > 0.7
), reached(series_id, here) AS (
    SELECT series_id, series_id FROM series_metadata
    UNION
    SELECT series_id, there FROM reached JOIN both_ways USING (here)
)
SELECT series_id, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY series_id
