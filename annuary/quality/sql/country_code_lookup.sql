-- uses: flat_rows
SELECT source, raw_country AS raw_code,
       CASE WHEN exact.iso3 IS NOT NULL THEN 'listed'
            WHEN tidy.iso3 IS NOT NULL THEN 'repairable' ELSE 'unlisted' END AS outcome,
       coalesce(exact.iso3, tidy.iso3) AS iso3,
       coalesce(exact.country_name, tidy.country_name) AS country_name, count(*) AS n_rows
FROM flat_rows
LEFT JOIN countries exact ON raw_country = exact.iso3
LEFT JOIN countries tidy ON country_key = tidy.iso3
WHERE source <> 'worldbank' AND raw_country IS NOT NULL
GROUP BY ALL
