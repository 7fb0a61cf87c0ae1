-- uses: staged
SELECT iso3, country_name, year,
       max(value) FILTER (indicator = 'health_expenditure_pct_gdp') AS health_share,
       max(value) FILTER (indicator = 'life_expectancy_total') AS life_years,
       max(value) FILTER (indicator = 'obesity_or_overweight_population_measured')
           AS weight_measured,
       max(value) FILTER (indicator = 'obesity_or_overweight_population_self_reported')
           AS weight_reported,
       max(value) FILTER (indicator = 'ptr_aw67') AS tax_low_wage,
       max(value) FILTER (indicator = 'ptr_other') AS tax_other
FROM staged JOIN dim_country ON country = country_name GROUP BY ALL
