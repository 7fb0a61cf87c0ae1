-- uses: wide_mart_rebuild
WITH spent AS (
    SELECT iso3, country_name, year, population AS p, pharma_expenditure_per_capita_usd_ppp AS c,
           pharma_expenditure_pct_total * health_expenditure_pct_gdp / 100 AS pct_of_gdp
    FROM wide_mart_rebuild WHERE p IS NOT NULL AND c IS NOT NULL
)
SELECT now.iso3, now.country_name, now.year, now.p * now.c AS spending,
       (now.p - earlier.p) * earlier.c AS population_effect,
       (now.c - earlier.c) * now.p AS per_capita_effect, now.pct_of_gdp
FROM spent now LEFT JOIN spent earlier ON earlier.iso3 = now.iso3 AND earlier.year = now.year - 1
