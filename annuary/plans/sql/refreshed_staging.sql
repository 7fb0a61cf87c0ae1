-- The staging tables after the responses have been loaded.
-- uses: fresh_means, staged
SELECT * FROM fresh_means
UNION ALL BY NAME
SELECT * FROM staged ANTI JOIN fresh_means USING (source, country, year, indicator)
