-- The best staging row of every key from 1990.
-- uses: staged
SELECT country, year, indicator, value, source
FROM staged WHERE year >= 1990
QUALIFY rank = min(rank) OVER (PARTITION BY country, year, indicator)
