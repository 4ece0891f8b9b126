-- uses: run_outcomes
SELECT source_name, status, count(*) AS run_count, sum(records_inserted)::BIGINT AS records_inserted
FROM run_outcomes
GROUP BY source_name, status
