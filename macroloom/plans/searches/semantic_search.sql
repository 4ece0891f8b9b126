-- uses: finite_vectors
WITH scores AS (
    SELECT q.id AS request_id, s.id AS series_id,
           list_cosine_similarity(q.vector, s.vector) AS similarity
    FROM finite_vectors q, finite_vectors s
    WHERE q.kind = 'request' AND s.kind = 'series' AND q.usable AND s.usable
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY round(similarity, 13) DESC, series_id)::INT AS rank,
       series_id, source_series_id, series_name, similarity
FROM scores JOIN series_metadata USING (series_id)
QUALIFY rank <= 10
