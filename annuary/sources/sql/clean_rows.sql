-- The flat rows that a load accepts.
-- uses: flat_rows
SELECT source, rank, batch_ts, received_at, country, year, indicator, value
FROM flat_rows
WHERE country IS NOT NULL AND indicator IS NOT NULL AND year >= 1990
  AND (value IS NOT NULL OR source = 'sdmx')
