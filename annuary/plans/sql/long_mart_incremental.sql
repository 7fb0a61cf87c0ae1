-- uses: staging_winners, facts
WITH touched AS (
    SELECT * FROM staged WHERE coalesce(load_ts > (SELECT max(load_ts) FROM facts), true)
), winners AS (
    SELECT * FROM staging_winners SEMI JOIN touched USING (country, year, indicator)
)
SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS load_ts FROM winners
UNION ALL BY NAME
SELECT * FROM facts ANTI JOIN winners USING (country, year, indicator)
