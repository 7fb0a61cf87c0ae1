-- uses: traced_rows, initial_load
WITH tidy AS (
    SELECT * REPLACE (upper(regexp_replace(country, {padding}, '', 'g')) AS country,
                      regexp_replace(indicator, {padding}, '', 'g') AS indicator)
    FROM traced_rows
)
SELECT country, year, indicator, payload_id, tidy.source, fetched_at,
       count(*) AS n_records, avg(tidy.value) AS payload_value,
       tidy.source = mart.source AS used, mart.value AS mart_value
FROM tidy
JOIN initial_load AS mart USING (country, year, indicator)
JOIN (SELECT DISTINCT payload_id, fetched_at FROM payloads) USING (payload_id)
GROUP BY ALL
