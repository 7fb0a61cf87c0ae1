-- uses: clean_rows
SELECT country, year, indicator, avg(value) AS value, source, batch_ts
FROM clean_rows WHERE received_at < TIMESTAMPTZ '2025-04-15 00:00:00+00'
GROUP BY country, year, indicator, source, rank, batch_ts
QUALIFY row_number() OVER (PARTITION BY country, year, indicator ORDER BY rank, batch_ts DESC) = 1
