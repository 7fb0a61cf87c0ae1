-- uses: known_facts
WITH covered AS (
    SELECT indicator, count(*) AS n_values, count(DISTINCT country) AS n_countries,
           min(year) AS first_year, max(year) AS last_year,
           count(*) FILTER (source = 'sdmx') AS n_sdmx,
           count(*) FILTER (source = 'worldbank') AS n_worldbank,
           count(*) FILTER (source = 'who') AS n_who
    FROM known_facts GROUP BY indicator
)
SELECT indicator, n_null, coalesce(n_values, 0) AS n_values,
       coalesce(n_countries, 0) AS n_countries, first_year, last_year,
       n_values / (n_countries * (last_year - first_year + 1)) AS completeness,
       coalesce(n_sdmx, 0) AS n_sdmx, coalesce(n_worldbank, 0) AS n_worldbank,
       coalesce(n_who, 0) AS n_who, coalesce(n_values - n_sdmx - n_worldbank - n_who, 0) AS n_other
FROM (SELECT indicator, count(*) - count(value) AS n_null FROM facts GROUP BY indicator)
LEFT JOIN covered USING (indicator)
