-- uses: fresh_means
SELECT country, year, indicator, value, source, load_ts
FROM fresh_means
QUALIFY rank = min(rank) OVER (PARTITION BY country, year, indicator)
