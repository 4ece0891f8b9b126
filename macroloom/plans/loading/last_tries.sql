-- How each recorded request ends: with its first final answer, or else after a fourth try.
WITH tries AS (
    SELECT *, coalesce(http_status NOT IN (429, 500, 502, 503, 504), false)
                  AND attempt BETWEEN 1 AND 4 AS is_final
    FROM provider_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, source_name, source_series_id, endpoint, attempt
                               ORDER BY response_id) = 1
)
SELECT * EXCLUDE (is_final) REPLACE (if(is_final, attempt, 4) AS attempt,
                                     if(is_final, http_status, NULL) AS http_status)
FROM tries
QUALIFY row_number() OVER (PARTITION BY run_id, source_name, source_series_id, endpoint
                           ORDER BY is_final DESC, tries.attempt) = 1
