-- uses: upsert_observations
-- Buckets change where rows lie, and not what a merge makes of them.
SELECT * FROM upsert_observations
