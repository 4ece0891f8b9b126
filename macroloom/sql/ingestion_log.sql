-- The state of each run is the last of its events.
CREATE OR REPLACE TEMPORARY VIEW ingestion_log AS
SELECT * EXCEPT (age)
FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY event_no DESC) AS age
      FROM stored_ingestion_log)
WHERE age = 1;
