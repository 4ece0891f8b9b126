WITH texts AS (
    SELECT 'request' AS field, request_id AS id, query_text AS text FROM search_requests
    UNION ALL SELECT 'name', series_id, series_name FROM series_metadata
    UNION ALL SELECT 'description', series_id, series_description FROM series_metadata
), words AS (
    SELECT field, id, '  ' || unnest(regexp_extract_all(lower(text), '[\pL\p{Nd}]+')) || ' ' AS word
    FROM texts
), sets AS (
    SELECT field, id, list(DISTINCT word[start:start + 2]) AS trigrams
    FROM (SELECT *, unnest(range(1, length(word) - 1)) AS start FROM words)
    GROUP BY field, id
), scores AS (
    SELECT q.id AS request_id, s.id AS series_id,
           max(len(list_intersect(q.trigrams, s.trigrams))
               / len(list_distinct(q.trigrams || s.trigrams))) AS similarity
    FROM sets q, sets s
    WHERE q.field = 'request' AND s.field <> 'request'
    GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, series_id)::INT AS rank,
       series_id, series_name, similarity
FROM scores JOIN series_metadata USING (series_id)
WHERE similarity >= 0.3
QUALIFY rank <= 10
