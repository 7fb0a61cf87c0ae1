-- uses: worldbank_records
SELECT country, year, indicator, value FROM worldbank_records
