-- uses: last_tries, fred_observations, valet_observations
FROM (FROM fred_observations UNION ALL FROM valet_observations)
SEMI JOIN last_tries USING (response_id)
WHERE observation_date >= DATE '2020-01-01'
