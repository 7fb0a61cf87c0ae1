-- The extracted rows of every source, each with the payload that it was read from.
-- uses: who_records, worldbank_records, used_cube_rows
SELECT 'who' AS source, payload_id, country, year, indicator, value
FROM who_records WHERE is_current
UNION ALL SELECT 'worldbank', * FROM worldbank_records
UNION ALL SELECT 'sdmx', * EXCLUDE (feed) FROM used_cube_rows
