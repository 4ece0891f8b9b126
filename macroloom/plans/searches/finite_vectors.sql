SELECT kind, id, vector::DOUBLE[] AS vector, list_min(vector) < 0 OR list_max(vector) > 0 AS usable
FROM (SELECT 'request' AS kind, request_id AS id, query_embedding AS vector FROM search_requests
      UNION ALL SELECT 'series', series_id, description_embedding FROM series_metadata)
WHERE len(vector) = 384 AND len([x FOR x IN vector IF isfinite(x)]) = 384
