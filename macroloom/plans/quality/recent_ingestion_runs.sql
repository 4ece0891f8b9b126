SELECT log_id, status, series_count, records_inserted,
       (epoch_us(ingestion_end) - epoch_us(ingestion_start)) / 1e6 AS duration_seconds
FROM ingestion_log
WHERE status = 'success'
ORDER BY log_id DESC
LIMIT 10
