-- uses: staged
WITH paired AS (
    SELECT country, year, indicator, bank.value AS x, cube.value AS y
    FROM (SELECT * FROM staged WHERE source = 'worldbank' AND value IS NOT NULL) bank
    LEFT JOIN (SELECT * FROM staged WHERE source = 'sdmx') cube USING (country, year, indicator)
), lines AS (
    SELECT indicator, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
           count(*) AS n_pairs
    FROM paired WHERE y IS NOT NULL
    GROUP BY indicator HAVING count(*) >= 10 AND count(DISTINCT x) > 1
)
SELECT country, year, indicator, x AS worldbank_value, intercept + slope * x AS estimate, n_pairs
FROM paired JOIN lines USING (indicator) WHERE y IS NULL
