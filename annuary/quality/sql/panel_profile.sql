-- uses: staged, facts
WITH stored AS (
    SELECT 'staging_' || source AS table_name, country, year, indicator, value, load_ts FROM staged
    UNION ALL SELECT 'mart_long', country, year, indicator, value, load_ts FROM facts
), panels AS (
    SELECT unnest(['staging_who', 'staging_worldbank', 'staging_sdmx', 'mart_long']) AS table_name
)
SELECT table_name, count(country) AS n_rows, count(value) AS n_values,
       count(DISTINCT indicator) AS n_indicators, count(DISTINCT country) AS n_countries,
       min(year) AS first_year, max(year) AS last_year, max(load_ts) AS last_load,
       coalesce(string_agg(DISTINCT country, '|' ORDER BY country), '') AS country_list
FROM panels LEFT JOIN stored USING (table_name) GROUP BY table_name
