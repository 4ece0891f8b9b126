-- uses: distinct_responses, units_of_codes
SELECT response_id, source_name, source_series_id, fetched_at,
       coalesce(detail ->> 'label', source_series_id) AS series_name,
       detail ->> 'description' AS series_description,
       coalesce(MAP {'daily': 'D', 'business': 'B', 'weekly': 'W', 'monthly': 'M', 'quarterly': 'Q',
                     'annual': 'A'}[lower(detail ->> 'frequency')], 'D') AS frequency,
       inferred_units AS units, NULL::VARCHAR AS seasonal_adjustment, 'CAN' AS geography
FROM (SELECT *, document -> ('$.seriesDetail."' || source_series_id || '"') AS detail
      FROM distinct_responses)
JOIN units_of_codes USING (source_series_id)
WHERE source_name = 'VALET' AND endpoint = 'metadata' AND document IS NOT NULL
