-- uses: units_of_codes
SELECT series_id, source_series_id, units, inferred_units
FROM series_metadata JOIN units_of_codes USING (source_series_id)
