-- uses: series_in_views, data_quality_dashboard
-- What the views say of each series at one stage of a backup and its restore.
SELECT source_name, source_series_id, shown.total_observations, null_count, shown.latest_date,
       latest_value, fx_rate_count
FROM series_in_views AS shown JOIN data_quality_dashboard USING (source_name, source_series_id)
