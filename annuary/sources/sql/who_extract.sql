-- uses: who_records
SELECT country, year, indicator, value FROM who_records WHERE is_current
