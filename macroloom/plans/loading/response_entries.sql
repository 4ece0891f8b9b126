-- uses: distinct_responses
-- The entries of the good observations responses, without FRED's marks for missing values.
WITH entries AS (
    SELECT * EXCLUDE (body, document), '$."' || source_series_id || '"' AS own,
           unnest(document -> '$.observations[*]') AS entry,
           generate_subscripts(document -> '$.observations[*]', 1)::INT AS position
    FROM distinct_responses
    WHERE endpoint = 'observations' AND source_name IN ('FRED', 'VALET')
), texts AS (
    SELECT *, if(source_name = 'FRED', entry ->> 'date', entry ->> 'd') AS date_text,
           CASE WHEN source_name = 'FRED' THEN entry ->> 'value'
                WHEN json_type(entry, own) = 'OBJECT' THEN entry ->> (own || '.v')
                WHEN json_exists(entry, own) THEN entry ->> own
                ELSE entry ->> 'v' END AS value_text
    FROM entries
)
SELECT response_id, run_id, source_name, source_series_id, fetched_at, position,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{1,2}-\d{1,2}')
            THEN try_cast(date_text AS DATE) END AS observation_date,
       CASE WHEN regexp_full_match(value_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(try_cast(value_text AS DECIMAL(38, 20)) AS DECIMAL(20, 6)) END AS value,
       CASE WHEN observation_date IS NULL THEN 'bad_date'
            WHEN value IS NULL THEN 'bad_value' END AS reason
FROM texts
WHERE source_name <> 'FRED' OR value_text IS DISTINCT FROM '.'
