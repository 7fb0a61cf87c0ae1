-- What verifying a refreshed warehouse reports, apart from the previews.
-- uses: refresh_audit_trail
WITH stored AS (
    SELECT 'staging_' || source AS table_name, year, load_ts FROM refreshed_staging
    UNION ALL
    SELECT 'mart_long', year, coalesce(stored_ts, TIMESTAMPTZ '2025-07-01 00:00:00+00')
    FROM refreshed_long_mart
    UNION ALL SELECT 'dim_country', NULL, NULL FROM dim_country_upsert
    UNION ALL SELECT 'country_year_wide', year, NULL FROM full_refresh
    UNION ALL SELECT 'run_log', NULL, NULL FROM refresh_audit_trail
), listed (name, step, has_load_time) AS (
    VALUES ('staging_who', 'load_who', true),
           ('staging_worldbank', 'load_worldbank', true),
           ('staging_sdmx', 'load_sdmx', true),
           ('dim_country', 'integration_dim_country', false),
           ('mart_long', 'integration_long', true),
           ('country_year_wide', 'integration_wide_sql', false),
           ('run_log', NULL, false)
)
SELECT name AS table_name, count(stored.table_name) AS n_rows,
       CASE WHEN has_load_time
            THEN count(*) FILTER (load_ts = TIMESTAMPTZ '2025-07-01 00:00:00+00') END AS n_fresh,
       min(year) AS first_year, max(year) AS last_year, rows_out AS logged_rows
FROM listed
LEFT JOIN stored ON name = stored.table_name
LEFT JOIN refresh_audit_trail USING (step)
GROUP BY name, has_load_time, rows_out
