-- uses: normalized_rows
SELECT * EXCLUDE (source) FROM normalized_rows WHERE source = 'sdmx'
