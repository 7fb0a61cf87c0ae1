-- uses: staged, facts
WITH winners AS (
    SELECT country, year, indicator, value, source, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS load_ts
    FROM staged WHERE year >= 2000 AND source <> 'sdmx'
    QUALIFY rank = min(rank) OVER (PARTITION BY country, year, indicator)
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM facts ANTI JOIN winners USING (country, year, indicator)
