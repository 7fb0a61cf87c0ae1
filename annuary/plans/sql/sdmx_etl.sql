-- uses: refreshed_staging
SELECT country, year, indicator, value, load_ts FROM refreshed_staging WHERE source = 'sdmx'
