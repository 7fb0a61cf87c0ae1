-- uses: who_extract, worldbank_extract, sdmx_expenditure_extract
WITH yielded AS (
    SELECT feed, indicator, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
           min(year) AS first_year, max(year) AS last_year
    FROM (
        SELECT 'who' AS feed, indicator, country, year FROM who_extract
        UNION ALL SELECT 'worldbank', indicator, country, year FROM worldbank_extract
        UNION ALL SELECT 'expenditure', indicator, country, year FROM sdmx_expenditure_extract
        UNION ALL SELECT feed, indicator, country, year
                  FROM cube_rows WHERE feed <> 'expenditure' AND NOT has_failed
    ) GROUP BY ALL
), arrived AS (
    SELECT feed, indicator, count(*) AS n_requests, count(*) FILTER (broken) AS n_broken
    FROM responses WHERE is_current GROUP BY ALL
)
SELECT feed, indicator, provider_code IS NOT NULL AS in_catalog,
       coalesce(n_requests, 0) AS n_requests, coalesce(n_broken, 0) AS n_broken,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_countries, 0) AS n_countries,
       first_year, last_year,
       CASE WHEN arrived.n_requests IS NULL THEN 'not_fetched'
            WHEN yielded.n_rows IS NULL THEN 'no_rows' ELSE 'extracted' END AS outcome
FROM indicator_catalog
FULL JOIN arrived USING (feed, indicator)
LEFT JOIN yielded USING (feed, indicator)
