-- Formed from exact sums, so that a flat series has changes of exactly zero.
WITH months AS (
    SELECT series_id, year(observation_date) * 12 + month(observation_date) AS month_no,
           (sum(value) * 1000000)::HUGEINT AS total, count(*) AS n
    FROM economic_observations
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT b.series_id, b.month_no, (b.total * a.n - a.total * b.n) / (a.n * b.n) AS change
FROM months a JOIN months b ON b.series_id = a.series_id AND b.month_no = a.month_no + 1
