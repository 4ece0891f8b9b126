-- uses: distinct_responses
SELECT response_id, source_name, source_series_id, fetched_at,
       document ->> '$.seriess[0].title' AS series_name,
       document ->> '$.seriess[0].notes' AS series_description,
       document ->> '$.seriess[0].frequency_short' AS frequency,
       document ->> '$.seriess[0].units' AS units,
       document ->> '$.seriess[0].seasonal_adjustment_short' AS seasonal_adjustment,
       'USA' AS geography
FROM distinct_responses
WHERE source_name = 'FRED' AND endpoint = 'metadata' AND document IS NOT NULL
