-- uses: registered_links
SELECT 'vertex' AS kind, 'Indicator' AS label, count(*) AS stored_count, 0::BIGINT AS rejected_count
FROM series_metadata
UNION ALL SELECT 'vertex', 'DataSource', count(*), 0 FROM data_sources
UNION ALL SELECT 'vertex', 'Country', count(DISTINCT geography), 0 FROM series_metadata
UNION ALL SELECT 'vertex', 'Sector', count(DISTINCT category), 0 FROM series_metadata
UNION ALL SELECT 'edge', 'MEASURES', count(category), 0 FROM series_metadata
UNION ALL
SELECT 'edge', 'PUBLISHED_BY', count(source_name), count(*) - count(source_name)
FROM series_metadata LEFT JOIN data_sources USING (source_id)
UNION ALL
SELECT 'edge', edge_type, count(kept.link_id), count(link.link_id) - count(kept.link_id)
FROM unnest(['INFLUENCES', 'CORRELATES_WITH', 'LEADS']) types(edge_type)
LEFT JOIN indicator_links link ON link.link_type = edge_type
LEFT JOIN registered_links kept ON kept.link_id = link.link_id
GROUP BY edge_type
