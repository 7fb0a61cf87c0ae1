SELECT iso3, upper(country_name) AS country_name FROM countries
UNION ALL
SELECT iso3, country_name FROM dim_country WHERE iso3 NOT IN (SELECT iso3 FROM countries)
