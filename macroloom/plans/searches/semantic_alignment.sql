-- uses: finite_vectors
WITH sourced AS (
    SELECT series_id, source_name, vector
    FROM finite_vectors JOIN series_metadata ON series_id = id JOIN data_sources USING (source_id)
    WHERE kind = 'series' AND usable
)
SELECT a.series_id AS fred_series_id, b.series_id AS valet_series_id,
       list_cosine_similarity(a.vector, b.vector) AS similarity
FROM sourced a, sourced b
WHERE a.source_name = 'FRED' AND b.source_name = 'VALET' AND similarity > 0.8
