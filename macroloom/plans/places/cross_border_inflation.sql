-- uses: shape_contacts, regional_inflation_map
SELECT a.region_id AS state_id, b.region_id AS province_id, count(*) AS month_count,
       avg(a.avg_yoy_pct - b.avg_yoy_pct) AS mean_gap_pct,
       avg(abs(a.avg_yoy_pct - b.avg_yoy_pct)) AS mean_absolute_gap_pct
FROM regional_inflation_map a JOIN regional_inflation_map b USING (month)
WHERE a.country_code = 'USA' AND b.country_code = 'CAN'
    AND list_sort([a.region_id, b.region_id]) IN (
        SELECT list_sort([shape_id, region_id]) FROM shape_contacts)
GROUP BY ALL
