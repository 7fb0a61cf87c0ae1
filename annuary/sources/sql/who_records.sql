-- The usable records of all who payloads, superseded ones too.
-- uses: who_fields
WITH parsed AS (
    SELECT *, [TRY_CAST(regexp_extract(t, {number}) AS DOUBLE)
               FOR t IN [raw_year, raw_value]] AS numbers
    FROM who_fields JOIN countries ON area = iso3
)
SELECT payload_id, fetched_at, is_current, country_name AS country,
       TRY_CAST(numbers[1] AS INTEGER) AS year, indicator, numbers[2] AS value
FROM parsed
WHERE TRY_CAST(numbers[1] AS INTEGER) = numbers[1] AND isfinite(numbers[2])
