-- What each source's responses bring to its staging table.
-- uses: all_sources_extract
WITH tidy AS (
    SELECT source, year, value,
           [regexp_replace(t, {padding}, '', 'g')
            FOR t IN [country, indicator]] AS stripped
    FROM all_sources_extract WHERE year >= 1990
)
SELECT source, list_position(['sdmx', 'worldbank', 'who'], source) AS rank,
       upper(stripped[1]) AS country, year, stripped[2] AS indicator, avg(value) AS value,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS load_ts
FROM tidy GROUP BY ALL
