-- The lookups. Each takes constants or, after LATERAL, the columns of every row of a table.

CREATE OR REPLACE TEMPORARY FUNCTION calculate_yoy_growth(wanted_series BIGINT, wanted_date DATE)
RETURNS TABLE RETURN
SELECT * FROM yoy_growth WHERE series_id = wanted_series AND observation_date = wanted_date;

CREATE OR REPLACE TEMPORARY FUNCTION get_latest_observations(
    wanted_series BIGINT, wanted_rows INT DEFAULT 10)
RETURNS TABLE RETURN
SELECT recency, observation_date, value, datediff($as_of, observation_date) AS days_ago
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC) AS recency
      FROM economic_observations)
WHERE series_id = wanted_series AND recency <= wanted_rows;

-- Spark would apply a plain equality on the series only after pairing every observation with every
-- wanted date. The range filters the scan, and the complement is a join key.
CREATE OR REPLACE TEMPORARY FUNCTION calculate_moving_average(
    wanted_series BIGINT, window_end DATE, window_days INT DEFAULT 30)
RETURNS DOUBLE RETURN
SELECT double(sum(value)) / count(value) FROM economic_observations
WHERE series_id BETWEEN wanted_series AND wanted_series AND ~series_id = ~wanted_series
  AND observation_date BETWEEN date_sub(window_end, window_days - 1) AND window_end;

CREATE OR REPLACE TEMPORARY FUNCTION check_data_staleness(wanted_series BIGINT)
RETURNS TABLE RETURN SELECT * FROM series_staleness WHERE series_id = wanted_series;

CREATE OR REPLACE TEMPORARY FUNCTION find_series_near_location(
    site_lat DOUBLE, site_lon DOUBLE, km DOUBLE DEFAULT NULL)
RETURNS TABLE RETURN $series_within_km;

CREATE OR REPLACE TEMPORARY FUNCTION find_nearest_series(
    site_lat DOUBLE, site_lon DOUBLE, wanted_rows INT DEFAULT 10)
RETURNS TABLE RETURN $nearest_series;

CREATE OR REPLACE TEMPORARY FUNCTION distance_between_sources(source_a STRING, source_b STRING)
RETURNS TABLE RETURN
SELECT $km_from_a_to_b AS distance_km
FROM (SELECT max(if(is_a, point, NULL)) AS a, max(if(is_b, point, NULL)) AS b
      FROM (SELECT struct(lon, lat) AS point,
                   source_name = source_a AS is_a, source_name = source_b AS is_b
            FROM source_points));

CREATE OR REPLACE TEMPORARY FUNCTION series_by_geography()
RETURNS TABLE RETURN SELECT * FROM geography_summary;

CREATE OR REPLACE TEMPORARY FUNCTION series_type_centroid(wanted_type STRING)
RETURNS TABLE RETURN SELECT * FROM type_centroids WHERE series_type = wanted_type;
