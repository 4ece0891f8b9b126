WITH tidy AS (
    SELECT line_no, nullif(trim(COLUMNS(* EXCLUDE (line_no)), ' '), '') FROM asset_catalog
)
SELECT tidy.line_no, asset_id, field, field_value,
       if(count(term) = 0, 'unknown_term', 'inactive_term') AS problem
FROM tidy
CROSS JOIN LATERAL (
    VALUES ('asset_type', asset_type, 'Asset Type'), ('source', source, 'Data Source'),
           ('category', category, 'Industry Vertical'),
           ('sub_category', sub_category, '%Sub-Domain'),
           ('granularity', granularity, 'Geographic Granularity'), ('status', status, 'Data Status')
) fields(field, field_value, domains)
LEFT JOIN ontology_terms ON trim(term, ' ') = field_value AND domain LIKE domains
WHERE field_value IS NOT NULL
GROUP BY tidy.line_no, asset_id, field, field_value
HAVING bool_or(is_active) IS NOT TRUE
UNION ALL
SELECT line_no, asset_id, 'asset_id', asset_id, 'duplicate_id' FROM tidy
WHERE asset_id IS NOT NULL
QUALIFY line_no > min(line_no) OVER (PARTITION BY asset_id)
