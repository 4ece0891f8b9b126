-- uses: finite_vectors
WITH scores AS (
    SELECT q.id AS request_id, s.id AS series_id, list_distance(q.vector, s.vector) AS distance
    FROM finite_vectors q, finite_vectors s
    WHERE q.kind = 'request' AND s.kind = 'series'
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY distance, series_id)::INT AS rank,
       series_id, distance
FROM scores
QUALIFY rank <= 10
