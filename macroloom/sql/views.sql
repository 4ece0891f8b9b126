-- The views of the core tables. Each gives the same rows as the operator of its purpose.

-- Scaled to whole millionths, equal fractions of values give equal doubles.
CREATE OR REPLACE TEMPORARY FUNCTION quotient(numerator DOUBLE, denominator DOUBLE) RETURNS DOUBLE
RETURN try_divide(rint(numerator * 1e6), rint(denominator * 1e6));

-- Dividing in decimals rounds exact halves the right way.
CREATE OR REPLACE TEMPORARY FUNCTION rounded_percent(part DECIMAL(21, 6), whole DECIMAL(20, 6))
RETURNS DOUBLE
RETURN double(round(try_divide(part * 100, whole), 2));

CREATE OR REPLACE TEMPORARY FUNCTION freshness_of(age INT, limits ARRAY<INT>) RETURNS STRING
RETURN CASE WHEN age IS NULL THEN $no_data WHEN age > limits[1] THEN $stale
            WHEN age > limits[0] THEN $warning ELSE $fresh END;

CREATE OR REPLACE TEMPORARY VIEW data_sources AS SELECT * FROM stored_data_sources;

CREATE OR REPLACE TEMPORARY VIEW series_metadata AS SELECT * FROM stored_series_metadata;

CREATE OR REPLACE TEMPORARY VIEW economic_observations AS
SELECT * EXCEPT (revision, series_range) FROM stored_economic_observations;

CREATE OR REPLACE TEMPORARY VIEW sourced_series AS
SELECT series.*, source_name FROM series_metadata AS series JOIN data_sources USING (source_id);

-- Exchange rates

CREATE OR REPLACE TEMPORARY VIEW fx_rates_normalized AS
-- At most 2^20 remainders of ids, so a broadcast can keep other series out of the shuffle.
WITH remainders AS (
    SELECT DISTINCT pmod(series_id, 1048576) AS remainder FROM series_metadata
    WHERE source_series_id LIKE 'DEX%' OR source_series_id LIKE 'FX%'),
candidates AS (
    SELECT /*+ BROADCAST(remainders) */ series_id, observation_date, value
    FROM economic_observations SEMI JOIN remainders ON pmod(series_id, 1048576) = remainder),
quotes AS (
    SELECT observation_date, source_series_id, series_id, source_name, value, geography,
           CASE WHEN array_contains($direct_codes, source_series_id) THEN 'none'
                WHEN array_contains($inverted_codes, source_series_id) THEN 'inverted'
                WHEN source_series_id LIKE 'FX%' THEN 'cross_rate'
                ELSE 'unknown' END AS transformation_type
    FROM candidates JOIN sourced_series USING (series_id)
    WHERE value != 0 AND (source_series_id LIKE 'DEX%' OR source_series_id LIKE 'FX%')),
-- One row per calendar day, however large the warehouse is.
anchor AS (
    SELECT observation_date, min_by(value, series_id) AS cad_per_usd FROM quotes
    WHERE source_name = $anchor_source AND source_series_id = $anchor_code GROUP BY ALL)
SELECT /*+ BROADCAST(anchor) */
       observation_date, source_series_id, series_id, source_name, value AS raw_value, geography,
       CASE WHEN array_contains($inverted_codes || $unlabelled_inverted_codes, source_series_id)
            THEN quotient(1, value)
            WHEN transformation_type = 'cross_rate' THEN quotient(value, cad_per_usd)
            ELSE double(value) END AS usd_per_fx,
       transformation_type,
       coalesce(try_element_at($rate_descriptions, source_series_id),
                'USD per ' || substr(source_series_id, 3)) AS rate_description,
       quotient(1, cad_per_usd) AS usd_cad_rate_used, value AS original_raw_value
FROM quotes LEFT JOIN anchor USING (observation_date)
WHERE transformation_type != 'cross_rate' OR cad_per_usd IS NOT NULL;

-- Of the rates before the period only the last matters, so they collapse before the shuffle.
CREATE OR REPLACE TEMPORARY VIEW fx_volatility AS
WITH recent AS (
    SELECT series_id, source_series_id, max(observation_date) AS day,
           max_by(usd_per_fx, observation_date) AS rate
    FROM fx_rates_normalized
    GROUP BY series_id, source_series_id, greatest(observation_date, date_sub($as_of, 91))),
moves AS (
    SELECT *, 100 * abs(rate - previous) / previous AS move_pct
    FROM (SELECT *, lag(rate) OVER (PARTITION BY series_id ORDER BY day) AS previous FROM recent)
    WHERE previous IS NOT NULL)
SELECT series_id, source_series_id, count(*) AS trading_days,
       round(avg(move_pct), 4) AS avg_daily_move_pct,
       round(stddev_samp(move_pct), 4) AS volatility_stddev,
       round(max(move_pct), 4) AS max_daily_move_pct,
       min(day) AS period_start, max(day) AS period_end
FROM moves GROUP BY ALL;

CREATE OR REPLACE TEMPORARY VIEW currency_strength_index AS
SELECT *, round(100 * (current_rate - value_30d_ago) / value_30d_ago, 2) AS pct_change_30d,
       CASE WHEN current_rate > value_30d_ago THEN $strengthening
            WHEN current_rate < value_30d_ago THEN $weakening ELSE $stable END AS trend
FROM (SELECT series_id, observation_date, source_series_id, usd_per_fx AS current_rate,
             lag(usd_per_fx, 30) OVER (
                 PARTITION BY series_id ORDER BY observation_date) AS value_30d_ago
      FROM fx_rates_normalized WHERE array_contains($main_currencies, source_series_id))
WHERE value_30d_ago IS NOT NULL;

-- Growth and history

CREATE OR REPLACE TEMPORARY VIEW macro_indicators_latest AS
WITH newest AS (
    SELECT series_id, observation_date, value,
           row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC) AS recency
    FROM economic_observations),
compared AS (
    SELECT series_id, source_name, source_series_id, series_name, frequency, units, geography,
           max(observation_date) AS latest_date, min_by(value, recency) AS latest_value,
           max(if(recency > 1, value, NULL)) AS value_1y_ago
    FROM newest JOIN sourced_series USING (series_id)
    WHERE is_active AND recency <= $most_rows_per_year + 1 AND recency - 1 IN (
        0, coalesce(try_element_at($rows_per_year, frequency), $default_rows_per_year))
    GROUP BY ALL)
SELECT * EXCEPT (series_id),
       rounded_percent(latest_value - value_1y_ago, value_1y_ago) AS yoy_growth_pct,
       double(round(latest_value - value_1y_ago, 2)) AS yoy_change_absolute
FROM compared;

-- A calendar year is 365 or 366 days, so range frames find it without a self-join.
CREATE OR REPLACE TEMPORARY VIEW yoy_growth AS
SELECT *, rounded_percent(current_value - value_year_ago, value_year_ago) AS yoy_change_pct,
       current_value - value_year_ago AS yoy_change_absolute
FROM (SELECT series_id, observation_date, value AS current_value,
             if(datediff(observation_date, add_months(observation_date, -12)) = 365,
                first(value) OVER (PARTITION BY series_id ORDER BY day
                                   RANGE BETWEEN 365 PRECEDING AND 365 PRECEDING),
                first(value) OVER (PARTITION BY series_id ORDER BY day
                                   RANGE BETWEEN 366 PRECEDING AND 366 PRECEDING)) AS value_year_ago
      FROM (SELECT *, unix_date(observation_date) AS day FROM economic_observations));

CREATE OR REPLACE TEMPORARY VIEW latest_observations AS
SELECT series_id, source_series_id, series_name, newest.*
FROM (SELECT series_id, max(struct(observation_date, value, quality_flag)) AS newest
      FROM economic_observations GROUP BY ALL)
LEFT JOIN series_metadata USING (series_id);

CREATE OR REPLACE TEMPORARY VIEW recent_performance AS
SELECT series_id, series_name, observation_date, value,
       lag(value) OVER (PARTITION BY series_id ORDER BY observation_date) AS prev_value
FROM economic_observations JOIN series_metadata USING (series_id)
WHERE observation_date >= date_sub($as_of, 30) AND year >= year(date_sub($as_of, 30));

-- Summaries. A change comes from exact totals, or a flat series would turn into noise.

CREATE OR REPLACE TEMPORARY VIEW macro_monthly_summary AS
WITH months AS (
    SELECT series_id, trunc(observation_date, 'month') AS month, sum(value) AS total, count(*) AS n,
           min(value) AS min_value, max(value) AS max_value,
           min_by(value, observation_date) AS month_start_value,
           max_by(value, observation_date) AS month_end_value
    FROM economic_observations WHERE value IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT *, quotient(total * previous.n - previous.total * n, n * previous.n) AS mom_change
    FROM (SELECT *, lag(struct(total, n)) OVER (PARTITION BY series_id ORDER BY month) AS previous
          FROM months))
SELECT series_id, month, quotient(total, n) AS avg_value, min_value, max_value, month_start_value,
       month_end_value, mom_change,
       round(try_divide(100 * mom_change, quotient(previous.total, previous.n)), 2) AS mom_pct
FROM changes;

CREATE OR REPLACE TEMPORARY VIEW interest_rate_weekly AS
SELECT series_id, week, value_count, quotient(total, value_count) AS avg_rate, week_end_rate
FROM (SELECT series_id, trunc(observation_date, 'week') AS week, count(*) AS value_count,
             sum(value) AS total, max_by(value, observation_date) AS week_end_rate
      FROM economic_observations
      SEMI JOIN (SELECT * FROM series_metadata WHERE series_type = 'Interest Rate') USING (series_id)
      WHERE value IS NOT NULL GROUP BY ALL);

-- Housing. A county has one price series, so a window pairs it with the incomes in one scan.

CREATE OR REPLACE TEMPORARY VIEW housing_affordability AS
WITH county_series AS (
    SELECT series_id, source_series_id RLIKE $price_code AS is_price,
           regexp_extract(source_series_id, $price_code, 1)
               || regexp_extract(source_series_id, $income_code, 1) AS county_code
    FROM sourced_series WHERE source_name = 'FRED')
SELECT county_code, series_id AS income_series_id, observation_date, price.value AS price_index,
       value AS median_income, quotient(price.value, value) AS affordability_ratio
FROM (SELECT *, max(if(is_price, struct(value), NULL)) OVER (
                    PARTITION BY county_code, observation_date) AS price
      FROM economic_observations JOIN county_series USING (series_id) WHERE county_code != '')
WHERE price IS NOT NULL AND NOT is_price AND value IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW cook_county_housing_pilot AS
SELECT observation_date, price_index, median_income, affordability_ratio
FROM housing_affordability WHERE county_code = $pilot_county ORDER BY observation_date DESC;

-- Quality

CREATE OR REPLACE TEMPORARY VIEW series_coverage AS
SELECT series.*, coalesce(row_count, 0) AS row_count, coalesce(value_count, 0) AS value_count,
       earliest_date, latest_date, datediff($as_of, latest_date) AS age
FROM series_metadata AS series
LEFT JOIN (SELECT series_id, count(*) AS row_count, count(value) AS value_count,
                  min(observation_date) AS earliest_date, max(observation_date) AS latest_date
           FROM economic_observations GROUP BY ALL) USING (series_id);

-- An empty series counts as one missing value, so that it shows as 100% null.
CREATE OR REPLACE TEMPORARY VIEW data_quality_dashboard AS
WITH active AS (
    SELECT covered.*, source_name, greatest(row_count, 1) - value_count AS null_count,
           coalesce(try_element_at($dashboard_limits, frequency), $dashboard_default) AS limits
    FROM series_coverage AS covered JOIN data_sources USING (source_id) WHERE is_active)
SELECT source_name, source_series_id, series_name, frequency, geography,
       row_count AS total_observations, earliest_date, latest_date,
       datediff(latest_date, earliest_date) AS date_span_days, null_count,
       rounded_percent(null_count, greatest(row_count, 1)) AS null_pct,
       age AS days_since_last_update, limits[1] AS max_acceptable_lag_days,
       limits[0] AS warning_threshold_days, freshness_of(age, limits) AS freshness_status,
       timestamp_seconds(86400L * (unix_date(latest_date) + limits[1])) AS expected_update_by,
       limits[1] - age AS days_until_stale
FROM active
ORDER BY array_position(array($stale, $warning, $fresh, $no_data), freshness_status),
         days_since_last_update DESC, source_name, source_series_id;

CREATE OR REPLACE TEMPORARY VIEW series_staleness AS
SELECT series_id, source_series_id, series_name, latest_date AS last_observation_date,
       age AS days_since_update, frequency,
       freshness_of(age, coalesce(try_element_at($alerting_limits, frequency), $alerting_default))
           AS status
FROM series_coverage;

CREATE OR REPLACE TEMPORARY VIEW series_summary AS
SELECT series_id, source_name, source_series_id, series_name, frequency, units, geography,
       is_active, row_count AS observation_count, earliest_date, latest_date
FROM series_coverage LEFT JOIN data_sources USING (source_id);

-- Places

CREATE OR REPLACE TEMPORARY VIEW series_locations AS
SELECT *, location.* FROM series_metadata
WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW series_cells AS $series_cells;

CREATE OR REPLACE TEMPORARY VIEW series_map_data AS
SELECT series_id, source_series_id, series_name, series_type, lat AS latitude, lon AS longitude,
       to_json(struct('Point' AS type, array(lon, lat) AS coordinates)) AS geojson,
       latest_date AS last_updated, row_count AS observation_count
FROM (SELECT *, location.* FROM series_coverage) WHERE lon IS NOT NULL AND lat IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW regional_clusters AS
SELECT geography, series_type, count(*) AS series_count, avg(lat) AS cluster_latitude,
       avg(lon) AS cluster_longitude, max(lat) AS bbox_north, min(lat) AS bbox_south,
       max(lon) AS bbox_east, min(lon) AS bbox_west
FROM series_locations GROUP BY ALL;

CREATE OR REPLACE TEMPORARY VIEW source_points AS
SELECT source_name, avg(lon) AS lon, avg(lat) AS lat
FROM series_locations JOIN data_sources USING (source_id) GROUP BY ALL;

CREATE OR REPLACE TEMPORARY VIEW geography_summary AS
SELECT geography, count(*) AS series_count, sort_array(collect_set(series_type)) AS series_types
FROM series_metadata GROUP BY ALL;

CREATE OR REPLACE TEMPORARY VIEW type_centroids AS
SELECT series_type, count(*) AS series_count, avg(lat) AS centroid_latitude,
       avg(lon) AS centroid_longitude, sort_array(collect_set(geography)) AS geography_list
FROM series_locations WHERE series_type IS NOT NULL GROUP BY ALL;
