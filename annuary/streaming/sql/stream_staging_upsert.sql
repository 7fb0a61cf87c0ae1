-- uses: staging_backfill
SELECT * EXCLUDE (source) FROM staging_backfill WHERE source = 'who'
