-- Only the last delivery of a quote counts, and a null value withdraws the quote.
CREATE OR REPLACE TEMPORARY VIEW fx_daily_summary AS
WITH quotes AS (
    SELECT series_id, quoted_at, max(struct(fetched_at, feed_id, value)).value AS value
    FROM stored_observation_feed WHERE quoted_at IS NOT NULL GROUP BY series_id, quoted_at),
days AS (
    SELECT series_id, date_from_unix_date(int(floor(unix_seconds(quoted_at) / 86400))) AS day,
           count(*) AS n, sum(value) AS total, min(value) AS min_rate, max(value) AS max_rate,
           stddev_samp(value) AS volatility, min_by(value, quoted_at) AS open_rate,
           max_by(value, quoted_at) AS close_rate
    FROM quotes WHERE value IS NOT NULL GROUP BY ALL)
SELECT series_id, day, n AS quote_count, quotient(total, n) AS avg_rate, min_rate, max_rate,
       volatility, open_rate, close_rate,
       quotient(total * previous.n - previous.total * n, n * previous.n) AS daily_change
FROM (SELECT days.*, lag(struct(total, n)) OVER (PARTITION BY series_id ORDER BY day) AS previous
      FROM days JOIN series_metadata USING (series_id) WHERE series_type = 'FX');
