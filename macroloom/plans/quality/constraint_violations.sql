SELECT * FROM (VALUES
    ('observation_feed', 'series_id', 'not_null',
     (SELECT count(*) - count(series_id) FROM observation_feed)),
    ('observation_feed', 'observation_date', 'not_null',
     (SELECT count(*) - count(observation_date) FROM observation_feed)),
    ('observation_feed', 'series_id,observation_date', 'unique',
     (SELECT count(*) - count(DISTINCT (series_id, observation_date)) FROM observation_feed
      WHERE series_id IS NOT NULL AND observation_date IS NOT NULL)),
    ('economic_observations', 'series_id,observation_date', 'unique',
     (SELECT count(*) - count(DISTINCT (series_id, observation_date)) FROM economic_observations)),
    ('series_metadata', 'source_id,source_series_id', 'unique',
     (SELECT count(*) - count(DISTINCT (source_id, source_series_id)) FROM series_metadata)),
    ('observation_feed', 'series_id', 'reference',
     (SELECT count(series_id) FROM observation_feed ANTI JOIN series_metadata USING (series_id))),
    ('economic_observations', 'series_id', 'reference',
     (SELECT count(*) FROM economic_observations ANTI JOIN series_metadata USING (series_id))),
    ('ingestion_log', 'series_id', 'reference',
     (SELECT count(series_id) FROM ingestion_log ANTI JOIN series_metadata USING (series_id))),
    ('series_metadata', 'source_id', 'reference',
     (SELECT count(source_id) FROM series_metadata ANTI JOIN data_sources USING (source_id))),
    ('ingestion_log', 'source_id', 'reference',
     (SELECT count(source_id) FROM ingestion_log ANTI JOIN data_sources USING (source_id))),
    ('series_metadata', 'source_series_id', 'length',
     (SELECT count(*) FROM series_metadata WHERE length(source_series_id) > 100)),
    ('series_metadata', 'series_name', 'length',
     (SELECT count(*) FROM series_metadata WHERE length(series_name) > 255)),
    ('series_metadata', 'frequency', 'length',
     (SELECT count(*) FROM series_metadata WHERE length(frequency) > 20)),
    ('series_metadata', 'units', 'length',
     (SELECT count(*) FROM series_metadata WHERE length(units) > 100)),
    ('economic_observations', 'quality_flag', 'length',
     (SELECT count(*) FROM economic_observations WHERE length(quality_flag) > 10)),
    ('ingestion_log', 'status', 'allowed_values',
     (SELECT count(*) FROM ingestion_log
      WHERE status NOT IN ('running', 'success', 'failed', 'partial')))
) checks(table_name, column_name, rule, violations)
