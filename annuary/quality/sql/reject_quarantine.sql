-- uses: flat_rows
SELECT source, row_id, batch_ts, fault[1] AS reason, fault[2] AS raw_text
FROM (
    SELECT *, CASE WHEN raw_country IS NULL THEN ['no_country', raw_country]
                   WHEN country IS NULL THEN ['unlisted_code', raw_country]
                   WHEN raw_indicator IS NULL THEN ['no_indicator', raw_indicator]
                   WHEN year IS NULL THEN ['bad_year', raw_year]
                   WHEN value IS NULL AND source <> 'sdmx' THEN ['bad_value', raw_value]
                   WHEN year < 1990 THEN ['before_floor', raw_year] END AS fault
    FROM flat_rows
)
WHERE fault IS NOT NULL
