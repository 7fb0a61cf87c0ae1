-- uses: long_mart_build, wide_mart_rebuild
WITH rebuilt AS (
    SELECT iso3, country_name, year,
           max(value) FILTER (indicator = 'population') AS population,
           max(value) FILTER (indicator = 'life_expectancy_total') AS life_expectancy_total,
           max(value) FILTER (indicator = 'diabetes_prevalence_20_79') AS diabetes_prevalence_20_79,
           max(value) FILTER (indicator = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
           max(value) FILTER (indicator = 'health_expenditure_pct_gdp')
               AS health_expenditure_pct_gdp,
           max(value) FILTER (indicator = 'health_expenditure_per_capita_usd')
               AS health_expenditure_per_capita_usd,
           max(value) FILTER (indicator = 'pharma_expenditure_pct_total')
               AS pharma_expenditure_pct_total,
           max(value) FILTER (indicator = 'pharma_expenditure_per_capita_usd_ppp')
               AS pharma_expenditure_per_capita_usd_ppp,
           max(value) FILTER (indicator = 'hospital_expenditure_pct_total')
               AS hospital_expenditure_pct_total,
           max(value) FILTER (indicator = 'prevention_expenditure_pct_total')
               AS prevention_expenditure_pct_total,
           max(value) FILTER (indicator = 'obesity_adults') AS obesity_adults,
           max(value) FILTER (indicator = 'overweight_adults') AS overweight_adults
    FROM long_mart_build
    JOIN dim_country ON country = country_name
    GROUP BY ALL
)
SELECT *, true AS rewritten FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM wide_mart_rebuild)
UNION ALL
SELECT *, false FROM (SELECT * FROM rebuilt INTERSECT SELECT * FROM wide_mart_rebuild)
