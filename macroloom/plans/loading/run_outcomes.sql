-- uses: distinct_responses, failed_fred_runs, loaded_entries
WITH runs AS (
    SELECT run_id, source_name, count(DISTINCT source_series_id) AS series_count,
           min(fetched_at) AS ingestion_start, max(fetched_at) AS ingestion_end,
           count(DISTINCT source_series_id) FILTER (document NOT NULL AND endpoint = 'metadata')
               AS described,
           count(DISTINCT source_series_id) FILTER (document NOT NULL AND endpoint = 'observations')
               AS answered
    FROM distinct_responses
    GROUP BY ALL
)
SELECT run_id, source_name, series_count, ingestion_start, ingestion_end,
       CASE WHEN source_name NOT IN ('FRED', 'VALET') OR described = 0 OR f.run_id NOT NULL
                THEN 'failed'
            WHEN least(described, answered) < series_count THEN 'partial'
            ELSE 'success' END AS status,
       coalesce(entries, 0) AS records_inserted
FROM runs
LEFT JOIN failed_fred_runs f USING (run_id, source_name)
LEFT JOIN (SELECT run_id, source_name, count(*) AS entries FROM loaded_entries GROUP BY ALL)
    USING (run_id, source_name)
