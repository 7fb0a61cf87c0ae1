-- Every source's flat rows averaged by key, without a country list or a year floor.
-- uses: flat_rows
SELECT source, country_key AS country, year, indicator, avg(value) AS value
FROM flat_rows
WHERE country_key IS NOT NULL AND year IS NOT NULL AND indicator IS NOT NULL
  AND (value IS NOT NULL OR source = 'sdmx')
GROUP BY source, country_key, year, indicator
