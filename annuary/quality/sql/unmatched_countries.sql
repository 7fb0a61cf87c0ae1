-- uses: dim_country_upsert
SELECT *
FROM (
    SELECT country,
           (SELECT count(*) FROM dim_country WHERE country_name = country) AS codes_now,
           (SELECT count(*) FROM dim_country_upsert WHERE country_name = country) AS codes_after,
           count(*) AS n_rows, count(DISTINCT indicator) AS n_indicators,
           min(year) AS first_year, max(year) AS last_year
    FROM mart_long GROUP BY country
)
WHERE codes_now <> 1 OR codes_after <> 1
