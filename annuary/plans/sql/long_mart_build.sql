-- uses: staging_winners, facts
SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS load_ts FROM staging_winners
UNION ALL BY NAME
SELECT * FROM facts ANTI JOIN staging_winners USING (country, year, indicator)
