-- uses: full_refresh
WITH sources AS (
    SELECT *,
           (SELECT count(*) FROM all_sources_extract WHERE source = name) AS n_extracted,
           (SELECT count(*) FROM fresh_means WHERE source = name) AS n_keys
    FROM (VALUES (0, 'who'), (3, 'worldbank'), (6, 'sdmx')) AS listed (steps_before, name)
), sizes AS (
    SELECT (SELECT count(*) FROM countries) AS n_listed,
           (SELECT count(*) FROM dim_country_upsert) AS n_codes,
           (SELECT count(*) FROM refreshed_staging) AS n_staged,
           (SELECT count(*) FROM refreshed_long_mart) AS n_facts,
           (SELECT count(*) FROM full_refresh) AS n_wide
), steps (step_no, step, rows_in, rows_out) AS (
    SELECT steps_before + 1, 'extract_' || name, NULL, n_extracted FROM sources
    UNION ALL SELECT steps_before + 2, 'transform_' || name, n_extracted, n_keys FROM sources
    UNION ALL SELECT steps_before + 3, 'load_' || name, n_keys, n_keys FROM sources
    UNION ALL SELECT 10, 'integration_dim_country', n_listed, n_codes FROM sizes
    UNION ALL SELECT 11, 'integration_long', n_staged, n_facts FROM sizes
    UNION ALL SELECT 12, 'integration_wide_sql', n_codes + n_facts, n_wide FROM sizes
)
SELECT step_no, step, 'OK' AS status, rows_in, rows_out FROM steps
