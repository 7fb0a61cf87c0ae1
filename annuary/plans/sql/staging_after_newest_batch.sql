-- The staging tables after each flat feed's newest batch has been loaded.
-- uses: batch_means, staged
WITH batch AS (
    SELECT source, country, year, indicator, value, batch_ts AS load_ts
    FROM batch_means WHERE is_newest
)
SELECT * FROM batch
UNION ALL BY NAME
SELECT * EXCLUDE (rank) FROM staged ANTI JOIN batch USING (source, country, year, indicator)
