-- Each response once. `document` is its body if that is a JSON object sent with status 200.
SELECT DISTINCT *,
       CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
            THEN body END::JSON AS document
FROM provider_responses
