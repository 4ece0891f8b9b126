-- uses: distinct_responses, described_series, response_entries
WITH wanted AS (
    SELECT DISTINCT upper(trim(source)) AS source_name, trim(asset_id) AS source_series_id
    FROM asset_catalog
    WHERE trim(asset_type) = 'time-series' AND trim(status) IN ('Ingested', 'Planned')
        AND upper(trim(source)) IN ('FRED', 'VALET') AND trim(asset_id) <> ''
), fetched AS (
    SELECT source_name, source_series_id,
           bool_or(endpoint = 'observations' AND document NOT NULL) AS answered
    FROM distinct_responses GROUP BY ALL
), described AS (
    SELECT source_name, source_series_id, bool_and(series_name NOT NULL) AS named
    FROM described_series GROUP BY ALL
), entries AS (
    SELECT source_name, source_series_id, count(reason) AS bad,
           list(DISTINCT observation_date) FILTER (reason IS NULL) AS days
    FROM response_entries GROUP BY ALL
)
SELECT source_name, source_series_id,
       CASE WHEN answered IS NULL THEN 'not_fetched'
            WHEN named IS NOT TRUE OR (source_name = 'FRED' AND bad > 0) THEN 'failed'
            WHEN NOT answered THEN 'partial'
            ELSE 'success' END AS outcome,
       coalesce(len(if(outcome = 'success', days, NULL)), 0) AS dates_stored,
       if(outcome = 'success', list_min(days), NULL) AS first_date,
       if(outcome = 'success', list_max(days), NULL) AS last_date
FROM wanted
LEFT JOIN fetched USING (source_name, source_series_id)
LEFT JOIN described USING (source_name, source_series_id)
LEFT JOIN entries USING (source_name, source_series_id)
