-- The usable records of the complete worldbank downloads.
-- uses: download_stops
WITH records AS (
    SELECT responses.payload_id, indicator, unnest(records) AS record
    FROM responses JOIN download_stops USING (indicator)
    WHERE feed = 'worldbank' AND is_current AND state = 'complete'
      AND request_no BETWEEN 1 AND stop_page
), parsed AS (
    SELECT *, [TRY_CAST(regexp_extract(t, {number}) AS DOUBLE)
               FOR t IN [record ->> '$.date', record ->> '$.value']] AS numbers
    FROM records JOIN countries ON iso3 = (record ->> '$.countryiso3code')
)
SELECT payload_id, country_name AS country,
       CASE WHEN numbers[1] = floor(numbers[1]) THEN TRY_CAST(numbers[1] AS INTEGER) END AS year,
       indicator, numbers[2] AS value
FROM parsed WHERE isfinite(numbers[2])
