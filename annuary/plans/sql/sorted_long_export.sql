-- uses: facts
SELECT row_number() OVER (ORDER BY indicator, country, year) AS row_no,
       country, year, indicator, value
FROM facts
