-- uses: batch_means
SELECT country, year, indicator, value, source, batch_ts AS load_ts
FROM batch_means
QUALIFY row_number() OVER (PARTITION BY country, year, indicator ORDER BY rank, batch_ts DESC) = 1
