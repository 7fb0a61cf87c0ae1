-- uses: staging_after_newest_batch
SELECT * EXCLUDE (source) FROM staging_after_newest_batch WHERE source = 'sdmx'
