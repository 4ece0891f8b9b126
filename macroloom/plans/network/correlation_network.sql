-- uses: monthly_changes
WITH changes AS (
    SELECT monthly_changes.*, source_name, series_type
    FROM monthly_changes JOIN series_metadata USING (series_id) JOIN data_sources USING (source_id)
)
SELECT a.series_id AS fred_series_id, b.series_id AS valet_series_id, count(*) AS month_count,
       corr(a.change, b.change) AS correlation
FROM changes a JOIN changes b USING (month_no)
WHERE a.source_name = 'FRED' AND a.series_type IN ('Interest Rate', 'Monetary')
    AND b.source_name = 'VALET' AND b.series_type IN ('FX', 'Monetary')
GROUP BY ALL
HAVING month_count >= 24 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
    AND abs(correlation) > 0.7
