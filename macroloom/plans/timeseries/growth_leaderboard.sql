-- uses: indicator_growth
SELECT row_number() OVER (ORDER BY yoy_growth_pct DESC NULLS FIRST, series_id) AS position,
       series_id, source_name, source_series_id, series_name, latest_date, latest_value,
       yoy_growth_pct
FROM indicator_growth
