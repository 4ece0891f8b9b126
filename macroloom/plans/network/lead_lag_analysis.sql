-- uses: monthly_changes
WITH trials AS (
    SELECT DISTINCT src_series_id, dst_series_id, shift::INT AS shift
    FROM indicator_links, range(-6, 7) shifts(shift)
    WHERE src_series_id <> dst_series_id
), sources AS MATERIALIZED (
    SELECT trials.*, month_no + shift AS target_month, change
    FROM trials JOIN monthly_changes ON series_id = src_series_id
)
SELECT src_series_id, dst_series_id, shift AS best_lag_months,
       corr(a.change, b.change) AS correlation, count(*) AS month_count
FROM sources a JOIN monthly_changes b ON b.series_id = dst_series_id AND b.month_no = target_month
GROUP BY src_series_id, dst_series_id, shift
HAVING month_count >= 24 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
QUALIFY row_number() OVER (PARTITION BY src_series_id, dst_series_id
                           ORDER BY round(abs(correlation), 12) DESC, abs(shift), shift DESC) = 1
