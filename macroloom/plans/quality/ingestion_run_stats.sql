SELECT status, count(*) AS run_count, max(ingestion_end) AS most_recent,
       sum(coalesce(records_inserted, 0))::BIGINT AS records_inserted
FROM ingestion_log
GROUP BY status
