WITH counts (table_name, step, n_rows) AS (
    SELECT 'staging_who', 'integration_long', count(*) FROM staging_who
    UNION ALL SELECT 'staging_worldbank', 'integration_long', count(*) FROM staging_worldbank
    UNION ALL SELECT 'staging_sdmx', 'integration_long', count(*) FROM staging_sdmx
    UNION ALL SELECT 'dim_country', 'integration_wide_sql', count(*) FROM dim_country
    UNION ALL SELECT 'mart_long', 'integration_wide_sql', count(*) FROM mart_long
    UNION ALL SELECT 'country_year_wide', 'verification', NULL
)
SELECT *, (sum(coalesce(n_rows, 0)) OVER (PARTITION BY step))::BIGINT AS step_rows_in FROM counts
