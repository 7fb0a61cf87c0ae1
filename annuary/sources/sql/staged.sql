-- The three stored staging tables; a lower rank is more trusted.
SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
FROM (
    SELECT 'sdmx' AS source, 1 AS rank, * FROM staging_sdmx
    UNION ALL SELECT 'worldbank', 2, * FROM staging_worldbank
    UNION ALL SELECT 'who', 3, * FROM staging_who
)
