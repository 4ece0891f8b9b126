-- uses: fx_daily_moves
SELECT series_id, source_series_id, count(*) AS trading_days,
       round(avg(move_pct), 4) AS avg_daily_move_pct,
       round(stddev_samp(move_pct), 4) AS volatility_stddev,
       round(max(move_pct), 4) AS max_daily_move_pct,
       min(observation_date) AS period_start, max(observation_date) AS period_end
FROM fx_daily_moves
WHERE observation_date >= DATE '2025-04-01'
GROUP BY ALL
