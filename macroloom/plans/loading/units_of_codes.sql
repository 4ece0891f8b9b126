SELECT code AS source_series_id,
       CASE WHEN code ILIKE 'FX______%' THEN code[6:8] || ' per ' || code[3:5]
            WHEN code ILIKE 'FX%' THEN 'Exchange rate'
            WHEN code ILIKE 'V12253%' OR code ILIKE '%RATE%' THEN 'Percent' END AS inferred_units
FROM (SELECT source_series_id FROM series_metadata
      UNION SELECT source_series_id FROM provider_responses) codes(code)
