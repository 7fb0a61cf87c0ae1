-- uses: flat_rows, staged
WITH keys AS (
    SELECT source || '_rows' AS table_name, batch_ts, country_key AS country, year, indicator
    FROM flat_rows
    UNION ALL SELECT 'staging_' || source, NULL, country, year, indicator FROM staged
    UNION ALL SELECT 'mart_long', NULL, country, year, indicator FROM mart_long
), counted AS (
    SELECT table_name, count(*) FILTER (has_null) AS n_null,
           count(*) FILTER (NOT has_null)
               - count(DISTINCT (batch_ts, country, year, indicator)) FILTER (NOT has_null)
               AS n_duplicate
    FROM (SELECT *, country IS NULL OR year IS NULL OR indicator IS NULL AS has_null FROM keys)
    GROUP BY table_name
), panels AS (
    SELECT unnest(['who_rows', 'worldbank_rows', 'sdmx_rows', 'staging_who', 'staging_worldbank',
                   'staging_sdmx', 'mart_long']) AS table_name
)
SELECT table_name, unnest(['null_key', 'duplicate_key']) AS rule,
       unnest([coalesce(n_null, 0), coalesce(n_duplicate, 0)]) AS n_violations
FROM panels LEFT JOIN counted USING (table_name)
UNION ALL SELECT 'dim_country', 'duplicate_key', count(*) - count(DISTINCT iso3) FROM dim_country
UNION ALL SELECT 'dim_country', 'code_length', count(*) FROM dim_country WHERE length(iso3) <> 3
UNION ALL SELECT 'run_log', 'duplicate_key', count(*) - count(DISTINCT id) FROM run_log
UNION ALL SELECT 'run_log', 'status_value', count(*)
          FROM run_log WHERE status NOT IN ('OK', 'ERROR')
