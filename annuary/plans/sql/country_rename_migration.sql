-- uses: refreshed_staging, facts
WITH renames AS (
    SELECT stored.country_name AS former_name,
           arg_min(upper(listed.country_name), iso3) AS current_name
    FROM dim_country AS stored JOIN countries AS listed USING (iso3)
    WHERE stored.country_name NOT IN (SELECT upper(country_name) FROM countries)
    GROUP BY ALL
), stored_rows AS (
    SELECT 'staging_' || source AS table_name, * EXCLUDE (source, rank) FROM refreshed_staging
    UNION ALL BY NAME
    SELECT 'mart_long' AS table_name, * FROM facts
), moved AS (
    SELECT * REPLACE (coalesce(current_name, country) AS country)
    FROM stored_rows LEFT JOIN renames ON country = former_name
)
SELECT table_name, country, year, indicator, value, source, load_ts
FROM moved
QUALIFY row_number() OVER (
    PARTITION BY table_name, country, year, indicator
    ORDER BY load_ts DESC, former_name NULLS FIRST
) = 1
