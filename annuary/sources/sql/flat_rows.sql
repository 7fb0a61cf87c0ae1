-- Every delivered flat row, raw and parsed. country_key is the raw country, stripped and in upper
-- case; country is that of a named row, or the listed name of a coded one.
WITH delivered AS (
    SELECT 'sdmx' AS source, 1 AS rank, row_id, batch_ts, received_at,
           location_code AS raw_country, time_period AS raw_year,
           indicator AS raw_indicator, obs_value AS raw_value
    FROM sdmx_rows
    UNION ALL
    SELECT 'worldbank', 2, row_id, batch_ts, received_at, country, year, indicator, value
    FROM worldbank_rows
    UNION ALL
    SELECT 'who', 3, row_id, batch_ts, received_at,
           spatial_dim, time_dim, indicator_code, numeric_value
    FROM who_rows
), parsed AS (
    SELECT delivered.*,
           [regexp_replace(t, {padding}, '', 'g')
            FOR t IN [raw_country, country_name, raw_indicator]] AS stripped,
           [TRY_CAST(regexp_extract(t, {number}) AS DOUBLE)
            FOR t IN [raw_year, raw_value]] AS numbers
    FROM delivered LEFT JOIN countries ON raw_country = iso3
)
SELECT * EXCLUDE (stripped, numbers),
       upper(stripped[1]) AS country_key,
       upper(CASE source WHEN 'worldbank' THEN stripped[1] ELSE stripped[2] END) AS country,
       CASE WHEN numbers[1] = floor(numbers[1]) THEN TRY_CAST(numbers[1] AS INTEGER) END AS year,
       stripped[3] AS indicator,
       CASE WHEN isfinite(numbers[2]) THEN numbers[2] END AS value
FROM parsed
